"""Row-wise features across several columns of one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(cols: list[str]) -> Column:
    return F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))


def row_stat(cols: list[str], s: str) -> Column:
    """min, max, sum, mean, median or std (sample) across ``cols``, skipping
    nulls; null when all are null, except ``sum`` which is then 0."""
    arr = _present(cols)
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    if s == "sum":
        return total
    if s == "min":
        return F.array_min(arr)
    if s == "max":
        return F.array_max(arr)
    if s == "mean":
        return F.when(n > 0, total / n)
    if s == "median":
        srt = F.array_sort(arr)
        mid_hi = F.element_at(srt, (F.floor(n / 2) + 1).cast("int"))
        mid_lo = F.element_at(srt, (F.floor((n - 1) / 2) + 1).cast("int"))
        return F.when(n > 0, (mid_lo + mid_hi) / 2)
    if s == "std":
        mean = total / n
        ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
        return F.when(n > 1, F.sqrt(ss / (n - 1)))
    raise ValueError(s)


def row_kurtosis(cols: list[str]) -> Column:
    """Bias-corrected sample excess kurtosis across ``cols``, skipping nulls:
    (n-1)((n+1)g+6)/((n-2)(n-3)) with g the population excess kurtosis;
    null under four values, 0 for a constant row."""
    arr = _present(cols)
    n = F.size(arr).cast("double")
    mean = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n
    m2 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    m4 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + F.pow(x - mean, 4)) / n
    g = m4 / (m2 * m2) - 3
    value = (n - 1) * ((n + 1) * g + 6) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None)).when(m2 == 0, F.lit(0.0)).otherwise(value)


def row_null_count(cols: list[str]) -> Column:
    """Number of null cells among ``cols``."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def row_present_count(cols: list[str]) -> Column:
    """Number of non-null cells among ``cols``."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def time_decay(value: Column, age: Column, power: float = 2.0) -> Column:
    """value / |age|^power: older events weigh less; null for age 0 or null."""
    return F.try_divide(value.cast("double"), F.pow(F.abs(age.cast("double")), F.lit(power)))


def band_flags(col: str, bands: dict[str, tuple], scale: float = 1.0) -> list[Column]:
    """One 0/1 (double) flag per named band of ``col / scale``; a band is
    (low, high, low_closed, high_closed) with None for an open end, so bands
    may overlap."""
    x = F.col(col) / F.lit(scale)
    out = []
    for name, (low, high, low_closed, high_closed) in bands.items():
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((x >= low) if low_closed else (x > low))
        if high is not None:
            cond = cond & ((x <= high) if high_closed else (x < high))
        out.append(F.coalesce(cond, F.lit(False)).cast("double").alias(name))
    return out


def rule_flags(rules: dict[str, Column]) -> list[Column]:
    """0/1 (int) flags from predicates; a predicate on a null value is 0."""
    return [F.coalesce(pred, F.lit(False)).cast("int").alias(name) for name, pred in rules.items()]
