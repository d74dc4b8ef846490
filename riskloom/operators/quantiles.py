"""Exact quantiles per group, without buffering a group.

``exact_quantiles`` finds the order statistics a quantile needs (ranks
floor and ceil of q * (n - 1), interpolated linearly, so the median of an even
count is the mean of the two middle values): equal values are counted first,
running totals of the counts place each distinct value, and the values that
cover the wanted ranks are picked.  The totals run over range partitions, so
neither a large group nor an often repeated value meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_on_keys
from .ranking import prefix_sums


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: list[float], out: str = "q_{i}") -> DataFrame:
    """One row per group (groups with at least one non-null value) with the
    exact quantile ``out.format(i=index)`` for each q in ``qs``.  Null group
    keys form no group."""
    counts = (df.select(*groups, F.col(value).cast("double").alias("_v")).dropna()
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_n")))
    placed = prefix_sums(counts, groups, ["_v"], ["_n"])
    placed = join_on_keys(placed, placed.groupBy(*groups).agg(F.sum("_n").alias("_total")), groups)

    def at(rank):
        return F.max(F.when((F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n")), F.col("_v")))

    picked = []
    for i, q in enumerate(qs):
        place = F.lit(float(q)) * (F.col("_total") - 1)
        picked += [at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}"), F.max(place - F.floor(place)).alias(f"_part{i}")]
    return placed.groupBy(*groups).agg(*picked).select(
        *groups, *[(F.col(f"_lo{i}") + F.col(f"_part{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(out.format(i=i)) for i in range(len(qs))])


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, groups, value, [0.5], out=out.replace("{", "{{").replace("}", "}}"))


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns as a small driver-side dict (one value
    per column), computed with one distributed pass set per column stacked
    into a long frame."""
    longf = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x")) for c in cols])).alias("_s")
    ).select("_s._c", "_s._x")
    med = exact_quantiles(longf, ["_c"], "_x", [0.5], out="m").collect()
    found = {r["_c"]: r["m"] for r in med}
    return {c: found.get(c) for c in cols}
