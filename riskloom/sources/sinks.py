"""CSV sinks for submissions and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, int_cols: tuple[str, ...] = ("SK_ID_CURR",), null_value: str = "") -> str:
    """Headed CSV; id columns are written as integers, nulls as ``null_value``.
    Text keeps its outer spaces."""
    out = df.select([F.col(c).cast("long").alias(c) if c in int_cols else F.col(c) for c in df.columns])
    out.write.mode("errorifexists").option("header", True).option("nullValue", null_value).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path
