"""The statistics table: a statistic's name to an aggregate ``Column``.

Every aggregate operator builds its expressions here, so that the semantics
of each statistic are fixed in one place:

* ``sum`` of a present but all-null group is 0; ``sum_or_null`` keeps null
* ``var`` and ``std`` are sample statistics (null under two values)
* ``skew`` and ``kurt`` are population moments; a constant slice gives 0 and
  -3, and any null in the slice makes them null
* ``median`` and ``iqr`` are exact; ``iqr`` is null if any input is null
* ``count`` skips nulls, ``size`` counts rows, ``nunique`` counts distinct
  non-null values

An optional row condition restricts the statistic to a slice of the group,
which lets many slices (segments, newest-k windows) share one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS = ("mean", "min", "max", "sum", "sum_or_null", "var", "std", "skew", "kurt",
         "median", "iqr", "count", "size", "nunique")


def _masked(col: Column, cond: Column | None) -> Column:
    return col if cond is None else F.when(cond, col)


def slice_size(cond: Column | None) -> Column:
    """Rows in the slice (nulls included)."""
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))


def stat(name: str, col: Column | str, cond: Column | None = None) -> Column:
    """Aggregate expression for statistic ``name`` of ``col`` over the rows
    where ``cond`` holds (all rows when ``cond`` is None)."""
    c = F.col(col) if isinstance(col, str) else col
    x = _masked(c, cond)
    if name == "mean":
        return F.avg(x)
    if name == "min":
        return F.min(x)
    if name == "max":
        return F.max(x)
    if name == "sum":
        return F.coalesce(F.sum(x), F.lit(0)).cast("double")
    if name == "sum_or_null":
        return F.sum(x).cast("double")
    if name == "var":
        return F.var_samp(x)
    if name == "std":
        return F.stddev_samp(x)
    if name in ("skew", "kurt"):
        moment = F.skewness(x) if name == "skew" else F.kurtosis(x)
        constant = F.lit(0.0) if name == "skew" else F.lit(-3.0)
        complete = F.count(x) == slice_size(cond)
        return F.when(
            complete & (F.count(x) > 0),
            F.when(F.max(x) == F.min(x), constant).otherwise(moment),
        )
    if name == "median":
        return F.median(x)
    if name == "iqr":
        complete = F.count(x) == slice_size(cond)
        return F.when(complete, F.percentile(x, 0.75) - F.percentile(x, 0.25))
    if name == "count":
        return F.count(x)
    if name == "size":
        return slice_size(cond)
    if name == "nunique":
        return F.count_distinct(x)
    raise ValueError(f"unknown statistic {name!r}")


def nonempty(value: Column, cond: Column | None) -> Column:
    """``value`` where the slice has at least one row, else null (segment
    statistics of an empty segment are null, even sums)."""
    return F.when(slice_size(cond) > 0, value)
