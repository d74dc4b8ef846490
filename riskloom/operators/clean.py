"""Cleaning and column selection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def sentinel_to_null(df: DataFrame, codes: dict[str, list]) -> DataFrame:
    """Per-column codes that mean "missing" become null."""
    return df.withColumns({c: F.when(~F.col(c).isin(v), F.col(c)) for c, v in codes.items() if c in df.columns})


def range_to_null(df: DataFrame, lows: dict[str, float]) -> DataFrame:
    """Values strictly below a per-column bound become null."""
    return df.withColumns({c: F.when(F.col(c) >= low, F.col(c)) for c, low in lows.items() if c in df.columns})


def nonfinite_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN and both infinities become null in the (double) columns."""
    cols = cols or [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    def finite(c: str):
        return ~(F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(math.inf)))
    return df.withColumns({c: F.when(finite(c), F.col(c)) for c in cols})


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def select_features(df: DataFrame, exclude: tuple[str, ...] = ("SK_ID_CURR", "TARGET"),
                    drop: tuple[str, ...] = (), contains: str | None = None,
                    numeric_only: bool = False) -> list[str]:
    """Feature column names: not an id or the label, not in the drop list
    (absent names ignored), optionally containing a fragment or numeric."""
    cols = numeric_columns(df) if numeric_only else list(df.columns)
    return [c for c in cols if c not in exclude and c not in drop and (contains is None or contains in c)]


def split_labelled(df: DataFrame, label: str = "TARGET") -> tuple[DataFrame, DataFrame]:
    """Rows with a label (to train on) and rows without one (to score)."""
    return df.where(F.col(label).isNotNull()), df.where(F.col(label).isNull())


def filter_rows(df: DataFrame, equals: dict | None = None, not_equals: dict | None = None,
                contains: dict | None = None, isin: dict | None = None, any_of: bool = False) -> DataFrame:
    """Rows matching equality, null-keeping inequality (a null differs from
    every value), substring and list-membership conditions, combined with
    AND (or OR when ``any_of``)."""
    conds = [F.col(c) == v for c, v in (equals or {}).items()]
    conds += [~F.col(c).eqNullSafe(v) for c, v in (not_equals or {}).items()]
    conds += [F.col(c).contains(v) for c, v in (contains or {}).items()]
    conds += [F.col(c).isin(list(v)) for c, v in (isin or {}).items()]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond | c) if any_of else (cond & c)
    return df.where(F.coalesce(cond, F.lit(False)))
