"""Ordered-history operators: newest-k ranks, trends and latest values.

The entity's rows are ranked newest first (``rn`` = 1 is the newest) under a
total order.  Statistics over the newest k rows are then conditional
aggregates on ``rn <= k``, so all periods share one ranking.

Skew.  Spark keeps only each key's first ``k_max`` rows of a partition before
it brings the key's rows together, so a key with a large share of the table
sends few rows to its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_newest(df: DataFrame, key: str, order: list[Column], k_max: int | None) -> DataFrame:
    """Rows of ``df`` with ``rn`` (1 = first under ``order``) per ``key``;
    only rows with ``rn <= k_max`` are returned when ``k_max`` is given.

    ``order`` must make the order total, or rows that tie must be identical.
    Rows with a null key form a group of their own.
    """
    ranked = df.withColumn("rn", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked if k_max is None else ranked.where(F.col("rn") <= k_max)


def slope_column(y: Column | str, rn: Column | str, k: int) -> Column:
    """Least-squares slope of y against position rn - 1 over rows rn <= k.
    One row gives 0; any null y in the slice gives null."""
    y_ = F.col(y) if isinstance(y, str) else y
    r = F.col(rn) if isinstance(rn, str) else rn
    inside = r <= k
    n_rows = F.count(F.when(inside, 1))
    n_y = F.count(F.when(inside, y_))
    slope = F.regr_slope(F.when(inside, y_.cast("double")), F.when(inside, (r - 1).cast("double")))
    return F.when(n_rows == 0, F.lit(None)).when(n_y < n_rows, F.lit(None)) \
        .when(n_rows == 1, F.lit(0.0)).otherwise(slope)


def latest_value(col: str, order: list[Column]) -> Column:
    """The value of ``col`` on the newest row, as an aggregate (``max_by`` on
    a struct of the order columns; no window, so skew-safe)."""
    return F.max_by(F.col(col), F.struct(*order))


def period_columns(specs: list[tuple[str, list[str]]], periods: dict[str, int | None],
                   rn: str = "rn", name: str = "{period}{col}_{stat}", skip: tuple[str, ...] = (),
                   limit_all: bool = False) -> list:
    """Statistics over the newest k rows for each named period (``None``
    means all rows), from one ranked frame; statistics in ``skip`` are left
    out of limited periods, and of every period with ``limit_all``."""
    from ..functions.stats import stat as _stat
    out = []
    for period, k in periods.items():
        cond = None if k is None else (F.col(rn) <= k)
        for col, stats in specs:
            for s in stats:
                if s in skip and (k is not None or limit_all):
                    continue
                out.append(_stat(s, col, cond).cast("double").alias(name.format(period=period, col=col, stat=s)))
    return out


def latest_group_rows(df: DataFrame, ranked: DataFrame, key: str, sub: str) -> DataFrame:
    """All rows of ``df`` that belong to the ``sub`` entity (e.g. loan) owning
    the key's newest row (``rn`` = 1 in ``ranked``).  The join is on
    (key, sub), so a key with many loans is spread over many partitions."""
    newest = ranked.where(F.col("rn") == 1).select(key, sub).distinct()
    return df.join(newest, on=[key, sub], how="inner")

