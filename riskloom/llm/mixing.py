"""Mixing sources to target weights, block by block.

Each source's documents, in pseudorandom order, are packed into blocks of a
fixed number of words.  Every output shard draws how many blocks it takes from
each source: a source's blocks fall on the shards at random, so the counts within a
shard are multinomial, and all shards together meet the targets.  A drawn slot maps to a block through a
pseudorandom permutation of the source's block numbers, so a source repeats a
block only after it has given all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from .tables import SPACES, written

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 12  # about, in the mean
BUCKET_DOCS = 5_000
SLOT_RUN = 10_000


def source_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` shared by ``weights``; no target exceeds ``most`` times its
    source's size, and the excess is shared again among the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def shard_counts(owed: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source earlier shards take, and how many this one takes.

    The shards are halved again and again, each time with a binomial draw of the
    blocks that go to the first half.  Any task can thus work out any shard."""
    given, left, low, high = np.zeros(len(owed), np.int64), np.array(owed, np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        first = np.random.default_rng([seed, low, high]).binomial(left, (middle - low) / (high - low))
        if shard < middle:
            left, high = first, middle
        else:
            given, left, low = given + first, left - first, middle
    return given, left


def _drawn(owed: list[int], blocks: list[int], shards: int, seed: int):
    """A row for each source that a shard takes blocks from."""
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shard in batch.column("id").to_pylist():
                given, n = shard_counts(owed, shards, shard, seed)
                rows += [{"shard": shard, "source_no": i, "given": int(given[i]), "n": int(n[i]), "blocks": blocks[i]} for i in np.flatnonzero(n).tolist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int64()), ("source_no", pa.int32()), ("given", pa.int64()), ("n", pa.int64()), ("blocks", pa.int64())]))
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1, chosen by ``key``, at ``index``.

    A four-round Feistel network permutes the next power of four; numbers that
    land outside ``size`` go through it again."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    low, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, m, k = out[todo], half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for i in range(4):
            mix = (right + k + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def plan_mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, most: float = 2.0, seed: int = 17, shard_blocks: int = SHARD_BLOCKS,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents with their sources' targets, and what the mix takes.

    The first has ``doc_id, source, size, source_size, target`` and the row's
    place ``(source_no, start)`` for each row of ``docs``.  The second has
    ``source_no, start, pass, shard, block, first, last``: in its ``pass``-th round
    over a source, the mix takes words ``first`` to ``last`` (exclusive) of that row.

    Sources in code point order, null last, get ``weights`` in turn; together
    they give ``share`` times all words, in shards of about ``shard_blocks`` blocks.  ``most`` is a whole number.  A document
    without words has size 0 and is never taken.
    """
    spark = docs.sparkSession
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long").alias("size")), "mixing")
    # one row for each source: weights are set by source, so their list is short
    found = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect(),
                   key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    turns = [weights[i % len(weights)] for i in range(len(found))]
    targets = source_targets(sizes, turns, share * sum(sizes), most)
    blocks = [-(-n // BLOCK_WORDS) for n in sizes]
    owed = [min(round(b * t / n), round(most * b)) if n else 0 for b, t, n in zip(blocks, targets, sizes, strict=True)]

    table = [(i, r["source"], n, t, b, -(-r["docs"] // BUCKET_DOCS)) for i, (r, n, t, b) in enumerate(zip(found, sizes, targets, blocks, strict=True))]
    sources = F.broadcast(spark.createDataFrame(
        table, f"source_no int, source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, blocks long, buckets long"))
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("order", order).withColumn("bucket", F.pmod(F.xxhash64("order"), F.col("buckets"))))
    bucket_sizes = dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = written(dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source_no", "bucket"])
                     .select("doc_id", "source", "size", "source_size", "target", "source_no", (F.col("offset") + F.col("before")).alias("start")), "mixing")

    shards = -(-sum(owed) // shard_blocks)
    drawn = spark.range(shards).mapInArrow(_drawn(owed, blocks, shards, seed), "shard long, source_no int, given long, n long, blocks long")
    runs = drawn.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(SLOT_RUN))).alias("run")).repartition("source_no", "shard", "run")
    slots = runs.select("shard", "source_no", "blocks", F.explode(F.sequence(
        F.col("given") + F.col("run"), F.col("given") + F.least(F.col("run") + SLOT_RUN, "n") - 1)).alias("slot"))
    taken = slots.select("shard", "source_no", F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("pass"),
                         _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no") + seed).alias("block"))

    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select("source_no", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    # the drawn blocks grow with the corpus, though they come from a short table: no broadcast
    return placed, pieces.join(taken.hint("merge"), ["source_no", "block"]).select(
        "source_no", "start", "pass", "shard", "block",
        (F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start")).alias("first"),
        (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("start")).alias("last"))


_WORD = re.compile(f"[^{SPACES}]+")


def _cut(text: str, runs: np.ndarray) -> list[str]:
    """The passages of ``text`` in ``runs`` of (first, last); neighbouring runs are one passage, as it stands."""
    words, out, runs = [m.span() for m in _WORD.finditer(text)], [], sorted((r["first"], r["last"]) for r in runs)
    if runs[0][0] == 0 and runs[-1][1] == len(words) and sum(b - a for a, b in runs) == len(words):
        return [text]
    for first, last in runs:
        if out and out[-1][1] == first:
            out[-1][1] = last
        else:
            out.append([first, last])
    return [text[words[a][0]:words[b - 1][1]] for a, b in out]


@F.pandas_udf(ArrayType(StringType()))
def _cut_texts(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([_cut(t, r) for t, r in zip(texts, runs, strict=True)], dtype=object)


def mixed_texts(docs: DataFrame, weights: tuple[float, ...], text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each unbroken
    passage that the mix takes from a document in one pass.  ``options`` as in
    :func:`plan_mix`; documents are known by all their columns, so none may be a map."""
    own = F.struct(*[F.xxhash64(c).alias(c) if c == text_col else F.col(c) for c in docs.columns])
    keyed = docs.withColumn("_own", own)
    placed, taken = plan_mix(keyed, weights, id_col="_own", text_col=text_col, **options)
    runs = taken.groupBy("source_no", "start", "pass").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    drawn = placed.where("size > 0").join(runs, ["source_no", "start"]).select(F.col("doc_id").alias("_own"), "_runs")
    # repeated rows are drawn one by one, and their text is needed once
    return (keyed.dropDuplicates(["_own"]).join(drawn, "_own").withColumn(text_col, F.explode(_cut_texts(text_col, "_runs"))).select(*docs.columns))
