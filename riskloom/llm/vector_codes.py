"""Vectors compressed to codebook indexes, with k-means over cover trees.

Vectors are cut into equal parts, and each part has its own codebook.  Rows are
taken in blocks, wherever they lie, and every part of a block gets a cover tree:
a node's points lie within its radius, and its children's radii are at most half
as long.  Nodes carry the sum and count of their points.  A whole node goes to
one codebook entry when the triangle inequality shows that this entry is the
nearest for all its points; only the others are opened, down to comparisons with
single points (after Lang and Schubert, "Accelerating k-Means Clustering with
Cover Trees", 2023).

The trees are stored once and serve every round.  Only sums per entry leave a
task, so the driver sees no more than the codebooks themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written
from .top_k import scaled

BLOCK_ROWS = 8_192
LEAF_POINTS = 64
# Components are held within these limits, so that all distances are exact in floating point.
LIMIT = 1 << 22


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered ``points`` to ``entries``, as floats."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)


def _squares(gaps: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", gaps, gaps)


class CoverTree:
    """A cover tree over the rows of ``points``, held in flat arrays.

    ``order`` lists the rows so that each node owns the run ``start:end``, its centre
    first; a node's children have consecutive numbers from ``child`` on.
    """

    FIELDS = {"start": np.int32, "end": np.int32, "child": np.int32, "children": np.int32, "radius": np.float64}

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: dict[str, np.ndarray]):
        self.points, self.order = points.astype(np.float64), order
        self.__dict__.update(nodes)
        sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(self.points, axis=0)])
        self.totals = sums[self.end] - sums[self.start]

    @classmethod
    def build(cls, rows: np.ndarray) -> CoverTree:
        rows, order = rows.astype(np.float64), np.arange(len(rows), dtype=np.int32)
        far = _squares(rows - rows[0])
        nodes, squares, at = [[0, len(rows), 0, 0, far.max()]], {0: far}, 0
        while at < len(nodes):
            start, end, _, _, reach = nodes[at]
            own = squares.pop(at)
            if end - start > LEAF_POINTS and reach > 0:
                left, put = order[start:end].copy(), start
                points, nodes[at][2] = rows[left], len(nodes)
                while len(left):
                    near = 4 * own <= reach
                    members, mine = left[near], own[near]
                    order[put:put + len(members)] = members
                    squares[len(nodes)] = mine
                    nodes.append([put, put + len(members), 0, 0, mine.max()])
                    put += len(members)
                    far = ~near
                    left, points = left[far], points[far]
                    own = _squares(points - points[:1])
                nodes[at][3] = len(nodes) - nodes[at][2]
            at += 1
        for node in nodes:
            node[4] **= 0.5
        columns = zip(*nodes, strict=True)
        return cls(rows[order], order, {name: np.array(c, kind) for (name, kind), c in zip(cls.FIELDS.items(), columns, strict=True)})

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's nearest entry (ties to the lower), in tree order, and the
        sums and counts of the points of each entry."""
        labels = np.empty(len(self.points), np.int64)
        sums, counts = np.zeros(entries.shape), np.zeros(len(entries), np.int64)
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            gaps = np.sqrt(squared_distances(self.points[self.start[nodes]], entries))
            best, row = gaps.argmin(axis=1), np.arange(len(nodes))
            least = gaps[row, best]
            gaps[row, best] = np.inf
            radius = self.radius[nodes]
            # the small factor keeps rounded roots from deciding a tie
            whole = (radius == 0) | ((least + 2 * radius) * (1 + 1e-9) < gaps.min(axis=1))
            done, to = nodes[whole], best[whole]
            size = self.end[done] - self.start[done]
            labels[_runs(self.start[done], size)] = np.repeat(to, size)
            np.add.at(sums, to, self.totals[done])
            np.add.at(counts, to, size)
            open_ = nodes[~whole]
            leaf = self.children[open_] == 0
            last = open_[leaf]
            single = _runs(self.start[last], self.end[last] - self.start[last])
            to = squared_distances(self.points[single], entries).argmin(axis=1)
            labels[single] = to
            np.add.at(sums, to, self.points[single])
            np.add.at(counts, to, 1)
            nodes = _runs(self.child[open_[~leaf]], self.children[open_[~leaf]])
        return labels, sums, counts


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every run."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts.astype(np.int64) - before, sizes) + np.arange(int(sizes.sum()))


def _planted(parts: int, width: int):
    """One row for each block of rows: ids, labels and a cover tree for each part."""
    def block(table: pa.Table) -> pa.RecordBatch:
        vectors = table.column("vector").combine_chunks()
        rows = np.zeros((table.num_rows, parts * width), np.int64)
        sizes = np.diff(vectors.offsets.to_numpy())
        rows[np.arange(parts * width) < sizes[:, None]] = vectors.flatten().to_numpy()
        rows = np.clip(rows, -LIMIT, LIMIT).reshape(len(rows), parts, width)
        trees = [CoverTree.build(rows[:, i]) for i in range(parts)]
        packed = {name: [[getattr(t, name).astype(kind).tobytes() for t in trees]] for name, kind in CoverTree.FIELDS.items()}
        packed |= {"points": [[t.points.astype(np.int32).tobytes() for t in trees]], "order": [[t.order.tobytes() for t in trees]]}
        one = [0, table.num_rows]
        lists = {name: pa.ListArray.from_arrays(pa.array(one, pa.int32()), table.column(name).combine_chunks()) for name in ("vec_id", "label")}
        return pa.RecordBatch.from_pydict({**lists, **{k: pa.array(v, pa.list_(pa.binary())) for k, v in packed.items()}})

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while n + batch.num_rows >= BLOCK_ROWS:
                yield block(pa.Table.from_batches([*held, batch.slice(0, BLOCK_ROWS - n)]))
                batch, held, n = batch.slice(BLOCK_ROWS - n), [], 0
            held, n = [*held, batch], n + batch.num_rows
        if n:
            yield block(pa.Table.from_batches(held))
    return planted


def _trees(batch: pa.RecordBatch, row: int, width: int) -> Iterator[CoverTree]:
    cells = {name: batch.column(name)[row].as_py() for name in (*CoverTree.FIELDS, "points", "order")}
    for i in range(len(cells["order"])):
        yield CoverTree(np.frombuffer(cells["points"][i], np.int32).reshape(-1, width), np.frombuffer(cells["order"][i], np.int32),
                        {name: np.frombuffer(cells[name][i], kind) for name, kind in CoverTree.FIELDS.items()})


def _totals(books: np.ndarray):
    """Sums and counts of the points nearest to each entry, over all blocks of a task."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for i, tree in enumerate(_trees(batch, row, books.shape[2])):
                    _, more, n = tree.nearest(books[i])
                    sums[i] += more.astype(np.int64)
                    counts[i] += n
        part, entry, place = (x.ravel() for x in np.indices(books.shape))
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "place": place, "total": sums.ravel(),
                                          "n": np.repeat(counts.ravel(), books.shape[2])})
    return totals


def _coded(books: np.ndarray):
    """Every row's entries, and its squared distance to them over all parts."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("vec_id")[row].values
                codes, error = np.empty((len(ids), len(books)), np.int64), np.zeros(len(ids), np.int64)
                for i, tree in enumerate(_trees(batch, row, books.shape[2])):
                    labels, _, _ = tree.nearest(books[i])
                    codes[tree.order, i] = labels
                    error[tree.order] += ((tree.points - books[i][labels]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "label": batch.column("label")[row].values,
                                                  "entries": pa.array(list(codes), pa.list_(pa.int64())), "error": error})
    return coded


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, factor: float = 256.0, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, entries, error)`` for each usable row, and the codebooks
    as an array of parts x entries x components.

    Components count as floor(factor * x), and beyond ±2^22 as that bound.  Rows whose vector
    is null or holds a null or non-finite component are left out.  Shorter vectors, and
    lengths that are no multiple of ``parts``, are filled with zeros.

    A codebook starts as that part of the rows with the smallest ids (a null id comes last;
    rows that repeat an id are taken in the order of their vectors); with fewer rows it is
    shorter.  Each of the ``rounds`` moves every entry to the floored mean of the parts
    nearest to it; an entry without any stays.  ``error`` is the squared distance to
    the final entries, summed over the parts.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), scaled(vector_col, factor).alias("vector"), F.col(label_col).alias("label")).where("vector IS NOT NULL")
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = [r["vector"] for r in usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    books = np.zeros((len(first), parts * width))
    for i, vector in enumerate(first):
        books[i, :len(vector)] = np.clip(vector, -LIMIT, LIMIT)
    books = books.reshape(len(first), parts, width).swapaxes(0, 1)

    types = {f.name: f.dataType.simpleString() for f in usable.schema}
    packed = ", ".join(f"{name} array<binary>" for name in (*CoverTree.FIELDS, "points", "order"))
    trees = written(usable.mapInArrow(_planted(parts, width), f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, {packed}"), "vector_codes")
    for _ in range(rounds if len(first) else 0):
        found = trees.mapInArrow(_totals(books), "part long, entry long, place long, total long, n long")
        books = books.copy()
        for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    schema = f"vec_id {types['vec_id']}, label {types['label']}, entries array<long>, error long"
    return trees.mapInArrow(_coded(books), schema), books.astype(np.int64)
