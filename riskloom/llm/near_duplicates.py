"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A shingle's hash is its position under the first permutation of a universe of
2^32 places.  One more permutation, shifted by k places around the universe,
gives coordinate k of the signature, so two permutations make all coordinates
(Li and Li, "C-MinHash", 2022).  From there:

1. documents with the same shingle set become one class;
2. classes that agree on a band of coordinates meet, and those whose signatures
   agree as links' signatures do are joined into families;
3. within a family, links are confirmed on whole shingle sets.

Steps 2 and 3 emit spanning links only, never all pairs, and deal a large
bucket or family into pairs of blocks, so its size bounds neither a task's
memory nor the result's exactness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import block_pairs, run_bounds, sorted_runs, spanning_links, texts_of, written

WORDS = 5
# A link at the threshold misses all bands with a chance of (1 - 0.85^5)^26, about 2e-7.
BANDS, ROWS = 26, 5
COORDINATES = BANDS * ROWS
# Standard deviations below its mean at which a link's signature still counts.
SLACK = 4.8
BUCKET_BLOCK = 1_000
FAMILY_SHINGLES, FAMILY_BLOCK = 200_000, 1_000
FLAT_SHINGLES = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; of the
    whole sequence if there are fewer words, none if there is no word.  Words
    are split at ASCII white space, A-Z lower-cased."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - width + 1)
    total = np.full(n, min(len(h), width), np.uint64)
    for k in range(min(width, len(h))):
        total = total * _STEP + h[k:k + n]
    return np.unique(_mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash coordinates (32-bit) for each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((COORDINATES, len(sets)), np.uint32)
    for k in range(COORDINATES):
        x = (flat + np.uint32(k)) * np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[k] = np.minimum.reduceat(x, starts)
    return out.T


_SKETCH = "doc_id {id}, text_hash long, n_shingles long, class binary, bands array<long>, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        schema = schema or pa.schema([
            ("doc_id", batch.schema.field("doc_id").type), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
            ("class", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
        texts, at = batch.column("text"), 0
        while at < batch.num_rows:
            sets, size, start = [], 0, at
            while at < batch.num_rows and size < FLAT_SHINGLES:
                sets.append(shingles(texts[at].as_py()))
                size += len(sets[-1])
                at += 1
            full = [s for s in sets if len(s)]
            codes = signatures(full) if full else np.empty((0, COORDINATES), np.uint32)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for k in range(ROWS):
                keys = _mixed(keys * _STEP + codes[:, k::ROWS])
            rows = zip((xxhash.xxh3_128_digest(s.tobytes()) for s in full), keys.view(np.int64).tolist(),
                       (c.tobytes() for c in codes.astype(np.uint8)), strict=True)
            made = [next(rows) if len(s) else (None, None, None) for s in sets]
            classes, bands, sigs = zip(*made, strict=True)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(start, at - start), batch.column("text_hash").slice(start, at - start),
                pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sigs, pa.binary())], schema=schema)


def _alike(threshold: float):
    """Spanning links of each bucket among classes whose signatures agree enough."""
    match = threshold + (1 - threshold) / 256
    least = int(COORDINATES * match - SLACK * (COORDINATES * match * (1 - match)) ** 0.5)

    def alike(batches):
        for table in sorted_runs(batches, ["bucket", "block_a", "block_b"]):
            bounds = run_bounds(table, ["bucket", "block_a", "block_b"])
            classes = table.column("class").to_pylist()
            sigs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            sizes = np.diff(bounds)
            first = bounds[:-1][sizes == 2]
            pairs = first[(sigs[first] == sigs[first + 1]).sum(axis=1) >= least]
            links = [(i, i + 1) for i in pairs.tolist()]
            for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = sigs[start:start + size]
                links += [(start + i, start + j) for i, j in spanning_links(
                    size, lambda i, rest, own=own: (own[rest] == own[i]).sum(axis=1) >= least)]
            yield pa.RecordBatch.from_pydict({"a": [classes[i] for i, _ in links], "b": [classes[j] for _, j in links]},
                                             pa.schema([("a", pa.binary()), ("b", pa.binary())]))
    return alike


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links among sorted sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.append(0, np.cumsum(sizes))
    mark = np.zeros(codes.max() + 1, np.int64)

    def linked(i, rest):
        mine = codes[starts[i]:starts[i + 1]]
        mark[mine] = 1
        both = np.add.reduceat(mark[codes], starts[:-1])[rest]
        mark[mine] = 0
        return 100 * both >= percent * (sizes[rest] + sizes[i] - both)

    return spanning_links(len(sets), linked)


def _confirmed(percent: int):
    """Spanning links of each family, on whole shingle sets."""
    def confirmed(batches):
        for table in sorted_runs(batches, ["family", "block_a", "block_b"]):
            bounds = run_bounds(table, ["family", "block_a", "block_b"])
            classes, texts, links = table.column("class").to_pylist(), table.column("text"), []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = list({classes[i]: i for i in range(start, end)}.values())
                if len(own) > 1:
                    links += [(own[i], own[j]) for i, j in similar_sets([shingles(texts[i].as_py()) for i in own], percent)]
            yield pa.RecordBatch.from_pydict({"a": [classes[i] for i, _ in links], "b": [classes[j] for _, j in links]},
                                             pa.schema([("a", pa.binary()), ("b", pa.binary())]))
    return confirmed


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents whose sets of five-word shingles have 100 * intersection >=
    ``percent`` * union are linked; ``component_id`` is the smallest id reachable
    over links, ``kept`` whether that is the document's own.

    ``id_col`` may be of any ordered type.  A null or empty text, or one without
    words, is linked with nothing.  Rows
    that repeat an id are judged by their own texts.  A null id is never the
    smallest, and its row is kept only if its component has no other id.
    """
    link = "a binary, b binary"
    texts = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketch = written(texts.mapInArrow(_sketch, _SKETCH.format(id=id_type)), "near_duplicates")
    classes = sketch.where("class IS NOT NULL").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("who"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    classes = written(classes.select("class", "who.*", "n_shingles", "bands", "signature"), "near_duplicates")

    slots = classes.select("class", F.explode("bands").alias("bucket"))
    shared = (slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")))
    met = block_pairs(slots.join(shared, "bucket").join(classes.select("class", "signature"), "class"), "class", "blocks")
    keys = ["bucket", "block_a", "block_b"]
    families = connected_components(
        met.select(*keys, "class", "signature").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_alike(percent / 100), link), "a", "b").toDF("class", "family")

    members = classes.select("class", "doc_id", "text_hash", "n_shingles").join(families, "class")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / FAMILY_SHINGLES, F.count(F.lit(1)) / FAMILY_BLOCK)).alias("blocks"))
    wanted = members.join(blocks, "family").select("class", "family", "blocks", F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    keys = ["family", "block_a", "block_b"]
    linked = connected_components(
        block_pairs(found, "class", "blocks").select(*keys, "class", "text").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_confirmed(percent), link), "a", "b").toDF("class", "component")

    placed = classes.select("class", F.col("doc_id").alias("first_id")).join(linked, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(first, "component").select("class", "component_id")
    own = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketch.select("doc_id", "n_shingles", "class").join(ids, "class", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own.eqNullSafe(F.col("doc_id")), F.lit(False)).alias("kept")))
