"""Documents that share most of their word sequences, by T-occurrence search.

A document is the set of its word grams.  Over an inverted index, a partner of a
set is an entry that occurs in at least T of the lists of its grams.  The DivideSkip
algorithm (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches", 2008) merges the short lists, and probes the long
ones by binary search for the few entries that can still reach T.

One index cannot hold a corpus, so documents meet in three steps:

1. documents with equal sets become one class, and each class gives a sample: its
   grams with the smallest hashes, all of them if there are few;
2. of a class's sample lists, all but the longest T - 1 are short.  A partner is in one of
   these, so classes meet in their short lists only; the search over samples
   joins them into families;
3. the search over whole sets, within each family, confirms the links.

Large lists and families are dealt into pairs of blocks, and steps 2 and 3
emit spanning links only, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .near_duplicates import shingles
from .tables import block_pairs, run_bounds, sorted_runs, spanning_links, texts_of, written

WORDS = 4
SAMPLE = 64
# Chance that the samples of two linked sets have too few grams in common.
MISSED = 1e-10
# A pair of blocks fits the 16 bits that number an index's sets.
LIST_BLOCK = 20_000
FAMILY_GRAMS, FAMILY_BLOCK = 500_000, 2_000
PROBES = 1 << 20
# What a binary search costs against merging one entry of a list, for each halving.
PROBE_COST = 0.5


def sampled_overlap(percent: int) -> int:
    """Grams that samples of linked sets have in common, but for a chance of ``MISSED``.

    At least ``percent`` of the smallest hashes of a union belong to both sets."""
    p, chance = percent / 100, 0.0
    for t in range(SAMPLE + 1):
        chance += comb(SAMPLE, t) * p ** t * (1 - p) ** (SAMPLE - t)
        if chance > MISSED:
            return max(1, t)
    return SAMPLE


class GramIndex:
    """Inverted lists over sets of gram hashes, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.n, sizes = len(sets), np.array([len(s) for s in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.grams = np.split(codes, np.cumsum(sizes)[:-1])
        # entries sorted by gram, then by set: list after list in one array
        self.entries = np.sort(codes * np.int64(self.n) + np.repeat(np.arange(self.n), sizes))
        self.members = (self.entries % self.n).astype(np.uint16)  # a stable sort of 16 bits takes linear time
        self.starts = np.searchsorted(self.entries, np.arange(len(values) + 1) * np.int64(self.n))

    def search(self, i: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that hold at least ``least`` grams of set ``i``, and how many they hold."""
        grams = self.grams[i]
        lengths = self.starts[grams + 1] - self.starts[grams]
        grams = grams[np.argsort(-lengths, kind="stable")]
        aside = min(least - 1, int(least / (PROBE_COST * log2(lengths.max() + 1) + 1)))
        short = grams[aside:]
        merged = np.sort(np.concatenate([self.members[a:b] for a, b in zip(self.starts[short], self.starts[short + 1], strict=True)]), kind="stable")
        first = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        found, count = merged[first].astype(np.int64), np.diff(np.append(first, len(merged)))
        at = 0
        while True:
            able = count + (aside - at) >= least
            found, count = found[able], count[able]
            if at == aside or not len(found):
                return found, count
            probed = grams[at:min(aside, at + max(1, PROBES // len(found)))]
            wanted = probed[:, None] * np.int64(self.n) + found
            places = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            count += (self.entries[places] == wanted).sum(axis=0)
            at += len(probed)


def _linked(sets: list[np.ndarray], percent: int, samples_share: int | None = None) -> list[tuple[int, int]]:
    """Spanning links among sets with 100 * intersection >= percent * union; among samples,
    links where at least ``samples_share`` grams agree, or that share of a small set."""
    index, sizes = GramIndex(sets), np.array([len(s) for s in sets])

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        least = -(-percent * sizes[i] // 100)
        if samples_share is not None:
            least = _least(sizes[i], percent, samples_share)
        found, both = index.search(i, int(least))
        if samples_share is None:
            found = found[100 * both >= percent * (sizes[found] + sizes[i] - both)]
        hit = np.zeros(len(sets), bool)
        hit[found] = True
        return hit[rest]

    return spanning_links(len(sets), linked)


def _least(size, percent: int, samples_share: int):
    """Sample grams that a set of ``size`` sample grams has in common with every partner."""
    return -(-percent * size // 100) if 100 * size <= percent * SAMPLE else samples_share


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, samples = [], [], []
        for text in batch.column("text"):
            grams = shingles(text.as_py(), WORDS)
            sizes.append(len(grams))
            classes.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            samples.append(grams[:SAMPLE].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(samples, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "class", "sample"])


def _links_of(keys: list[str], column: str, read, percent: int, samples_share: int | None = None):
    """Spanning links of each run of equal ``keys``; ``read`` turns a cell of ``column`` into a set of grams."""
    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, keys):
            bounds, classes, cells, links = run_bounds(table, keys), table.column("class").to_pylist(), table.column(column), []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = list({classes[i]: i for i in range(start, end)}.values())
                if len(own) > 1:
                    links += [(own[i], own[j]) for i, j in _linked([read(cells[i]) for i in own], percent, samples_share)]
            yield pa.RecordBatch.from_pydict({"a": [classes[i] for i, _ in links], "b": [classes[j] for _, j in links]},
                                             pa.schema([("a", pa.binary()), ("b", pa.binary())]))
    return links_of


def _met(rows: DataFrame, keys: list[str], *args) -> DataFrame:
    return connected_components(rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links_of(keys, *args), "a binary, b binary"), "a", "b")


def gram_join(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Documents whose sets of four-word shingles have 100 * intersection >=
    ``percent`` * union are linked; ``component_id`` is the smallest id reachable over links.

    Fewer than four words make one shingle.  A null or empty text, or one without words, is
    linked with nothing.  Rows that repeat an id are judged by their own texts, and a null
    id is never the smallest.  Sets of up to ``SAMPLE`` * ``percent`` / 100 grams lose no link,
    larger ones each with a chance of ``MISSED``.
    """
    share = sampled_overlap(percent)
    texts = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sets = written(texts.mapInArrow(_sets, f"doc_id {id_type}, text_hash long, n_shingles long, class binary, sample array<long>"), "gram_join")
    classes = written(sets.where("class IS NOT NULL").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("who"),
        F.first("n_shingles").alias("n_shingles"), F.first("sample").alias("sample")).select("class", "who.*", "n_shingles", "sample"), "gram_join")

    slots = classes.select("class", F.size("sample").alias("grams"), F.explode("sample").alias("gram"))
    lists = slots.groupBy("gram").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    own = Window.partitionBy("class")
    # a class with fewer than T lists that others share has no partner; its lists of one entry are the shortest
    least = F.when(100 * F.col("grams") <= percent * SAMPLE, F.ceil(percent * F.col("grams") / 100)).otherwise(share)
    short = slots.join(lists, "gram").withColumn("shared", F.count(F.lit(1)).over(own)).withColumn(
        "place", F.row_number().over(own.orderBy("length", "gram"))).where(F.col("place") <= F.col("shared") - least + 1).select("gram", "class")
    short = written(short, "gram_join")
    # lists with the same members would give the same links
    groups = short.groupBy("gram").agg(F.count(F.lit(1)).alias("length"), F.bit_xor(F.xxhash64("class")).alias("members")).where("length > 1")
    groups = groups.groupBy("length", "members").agg(F.min("gram").alias("gram")).select("gram", F.ceil(F.col("length") / LIST_BLOCK).alias("blocks"))
    meeting = block_pairs(short.join(groups, "gram").join(classes.select("class", "sample"), "class"), "class", "blocks")
    families = _met(meeting.select("gram", "block_a", "block_b", "class", "sample"), ["gram", "block_a", "block_b"], "sample",
                    lambda cell: cell.values.to_numpy(), percent, share).toDF("class", "family")

    members = classes.select("class", "doc_id", "text_hash", "n_shingles").join(families, "class")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / FAMILY_GRAMS, F.count(F.lit(1)) / FAMILY_BLOCK)).alias("blocks"))
    wanted = members.join(blocks, "family").select("class", "family", "blocks", F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    linked = _met(block_pairs(found, "class", "blocks").select("family", "block_a", "block_b", "class", "text"), ["family", "block_a", "block_b"], "text",
                  lambda cell: shingles(cell.as_py(), WORDS), percent).toDF("class", "component")

    placed = classes.select("class", F.col("doc_id").alias("first_id")).join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    ids = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("class", "component_id")
    return sets.select("doc_id", "n_shingles", "class").join(ids, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
