"""User functions over the rows of a key (``applyInPandas``).

A plain grouped map gathers every row of a key into one task.  When the user's
features combine from parts (sums, minima, maxima), pass ``combine``: the
function then always works on hash slices of a key's rows, each of about
``slice_rows`` rows at most, and the partial rows are merged per key with a
native aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMBINERS = {"sum": F.sum, "max": F.max, "min": F.min}
SLICE_ROWS = 250_000


def group_apply(df: DataFrame, key: str, func: Callable, schema: str,
                combine: dict[str, str] | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One feature row per key from ``func`` (pandas frame in, frame out)."""
    if not combine:
        return df.groupBy(key).applyInPandas(func, schema)
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    # at most one such key for every ``slice_rows`` rows, so they are broadcast and the rows move once
    heavy = F.broadcast(counts.where(F.col("_n") > slice_rows).select("_key", F.ceil(F.col("_n") / slice_rows).alias("_slices")))
    sliced = (df.join(heavy, F.col(key).eqNullSafe(F.col("_key")), "left")
              .withColumn("_slice", F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_slices")), F.lit(0))).drop("_key", "_slices"))
    known = sliced.where(F.col(key).isNotNull()).repartition(key, "_slice").sortWithinPartitions(key, "_slice")
    parts = known.mapInPandas(_each_slice(func, key), schema).unionByName(
        sliced.where(F.col(key).isNull()).groupBy(key, "_slice").applyInPandas(lambda pdf: func(pdf.drop(columns=["_slice"])), schema))
    return parts.groupBy(key).agg(*[COMBINERS[how](c).alias(c) for c, how in combine.items()])


def _each_slice(func: Callable, key: str) -> Callable:
    """Calls ``func`` for each run of rows with the same key and slice.  Many keys share a batch, since
    handing over each key's few rows by themselves takes longer than most functions."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def results(rows: pd.DataFrame, edges: list[int]) -> pd.DataFrame:
            rows = rows.drop(columns=["_slice"])
            return pd.concat([func(rows.iloc[a:b].reset_index(drop=True)) for a, b in zip(edges, edges[1:])], ignore_index=True)

        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            changed = np.zeros(max(0, len(rows) - 1), bool)
            for c in (key, "_slice"):
                changed |= rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1]
            edges = [0, *(np.flatnonzero(changed) + 1).tolist()]
            # the last run may go on in the next batch
            rest = rows.iloc[edges[-1]:]
            if len(edges) > 1:
                yield results(rows, edges)
        if rest is not None and len(rest):
            yield results(rest, [0, len(rest)])
    return apply
