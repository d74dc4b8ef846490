"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import unique_dir

# Word separators: space and the control characters tab to carriage return.
SPACES = r"\x20\x09-\x0D"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back, so
    that later steps neither recompute it nor depend on an executor's disk."""
    path = unique_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and text columns, named ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that each hold whole runs of equal ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= held[-1].column(key)[-1].as_py() != batch.column(key)[0].as_py()
        cuts = np.flatnonzero(changed)
        if not len(cuts):
            held.append(batch)
            continue
        if cuts[-1]:
            held.append(batch.slice(0, int(cuts[-1])))
        if held:
            yield pa.Table.from_batches(held)
        held = [batch.slice(int(cuts[-1]))]
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Start positions of the runs of equal ``keys``, and the row count."""
    changed = np.ones(table.num_rows, dtype=bool)
    changed[1:] = False
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), table.num_rows)


def spanning_links(n: int, linked_to: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the links among items 0..n-1.

    ``linked_to(i, others)`` says which of ``others`` item i links with.  Every
    item is compared with all items that no tree has reached yet, so no link
    between different trees is missed, and at most n - 1 links come out.
    """
    links, rest, queue = [], np.arange(n), []
    while queue or len(rest):
        if not queue:
            queue.append(int(rest[0]))
            rest = rest[1:]
        i = queue.pop()
        if len(rest):
            hit = linked_to(i, rest)
            links += [(i, int(j)) for j in rest[hit]]
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return links


def block_pairs(df: DataFrame, item: str, blocks: str) -> DataFrame:
    """Deal the items of each group into ``blocks`` blocks and repeat each item
    for every pair of blocks it belongs to, as columns ``block_a`` <= ``block_b``.

    Any two items of a group meet in at least one pair.  A group of one block
    stays whole as the pair (0, 0); a large one never sits in a single task.
    """
    own = F.pmod(F.xxhash64(F.col(item), F.lit("block")), F.col(blocks)).cast("int")
    other = F.explode(F.when(F.col(blocks) == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int")), F.array(own))))
    return (df.withColumn("_own", own).withColumn("_other", other)
            .withColumn("block_a", F.least("_own", "_other")).withColumn("block_b", F.greatest("_own", "_other"))
            .drop("_own", "_other"))
