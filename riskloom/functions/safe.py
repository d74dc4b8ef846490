"""Null-safe arithmetic used by the feature formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as double; null when either side is null or b is 0."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def ratio_zero(a: Column | str, b: Column | str) -> Column:
    """a / b, but 0 when b is 0 (even with a missing numerator)."""
    b_ = col_(b).cast("double")
    return F.when(b_ == 0, F.lit(0.0)).otherwise(F.try_divide(col_(a).cast("double"), b_))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (a null comparison counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def positive_part(c: Column | str) -> Column:
    """max(c, 0), with a missing value giving 0."""
    return F.coalesce(F.greatest(col_(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def null_if_in(c: Column | str, values) -> Column:
    """c, with the listed sentinel codes turned into null."""
    c_ = col_(c)
    return F.when(~c_.isin(list(values)), c_)


def null_if_below(c: Column | str, low) -> Column:
    """c, with values strictly below ``low`` turned into null."""
    c_ = col_(c)
    return F.when(c_ >= F.lit(low), c_)
