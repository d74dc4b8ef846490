"""Distributed exact ranking without a single-partition window.

``global_rank`` range-partitions the rows on the sort key, sorts each range
locally, numbers rows within their range, and adds the row counts of all
earlier ranges (one small number per range, computed once and broadcast as
a literal array).  Every step runs in parallel; a heavily repeated value is
split across ranges by the tie-breaking columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ..session import stored

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None,
                out: str = "_rank") -> DataFrame:
    """``df`` plus ``out``: the 0-based position of each row under ``order``
    (which must be a total order)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    # Store the numbered rows once so that counts and ranks read the same
    # partitioning (a recomputation could sample other range bounds).
    ranged = ranged.transform(stored)
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(acc)
        acc += counts.get(pid, 0)
    if not offsets:
        return ranged.withColumn(out, F.lit(None).cast("long")).drop("_mid", "_pid", "_local")
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (F.col("_pid") + 1).cast("int"))
    return ranged.withColumn(out, offset + F.col("_local")).drop("_mid", "_pid", "_local")


def prefix_sums(df: DataFrame, groups: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``df`` plus ``<v>_before`` for each (non-negative) value column: the sum of ``v`` over
    the rows of the same group that come earlier under ``order`` (which must
    be total within a group).

    Rows are range-partitioned on (groups, order) and summed locally in
    Arrow batches; the totals of earlier ranges are added as constants, and
    each group's starting offset is subtracted, so no group is ever gathered
    into one task.
    """
    import pandas as pd

    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    ranged = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    from pyspark.sql.types import DoubleType, StructField, StructType
    schema = StructType(list(ranged.schema.fields) + [StructField(f"_loc_{v}", DoubleType()) for v in values])

    def local(batches):
        carry = {v: 0.0 for v in values}
        for pdf in batches:
            for v in values:
                col = pdf[v].astype("float64").fillna(0.0)
                pdf[f"_loc_{v}"] = col.cumsum() - col + carry[v]
                carry[v] += float(col.sum())
            yield pd.DataFrame(pdf)

    local_sums = ranged.mapInPandas(local, schema).transform(stored)
    totals = {r["_pid"]: r for r in local_sums.groupBy("_pid").agg(
        *[F.sum(v).cast("double").alias(v) for v in values]).collect()}
    n_pid = max(totals) + 1 if totals else 0
    out = local_sums
    for v in values:
        offs, acc = [], 0.0
        for pid in range(n_pid):
            offs.append(acc)
            acc += float(totals[pid][v] or 0.0) if pid in totals else 0.0
        arr = F.array(*[F.lit(o) for o in offs]) if offs else F.array(F.lit(0.0))
        out = out.withColumn(f"_glob_{v}", F.col(f"_loc_{v}") + F.element_at(arr, (F.col("_pid") + 1).cast("int")))
    if groups:
        base = out.groupBy(*groups).agg(*[F.min(f"_glob_{v}").alias(f"_base_{v}") for v in values])
        from .joins import join_on_keys
        out = join_on_keys(out, base, groups)
    else:
        out = out.select("*", *[F.lit(0.0).alias(f"_base_{v}") for v in values])
    return out.select(*df.columns, *[(F.col(f"_glob_{v}") - F.col(f"_base_{v}")).alias(f"{v}_before")
                                     for v in values])
