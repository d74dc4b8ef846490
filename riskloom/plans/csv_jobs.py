"""CSV exchange: tables delivered or requested as headed CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.csv import cached_scan
from ..sources.schemas import schema_of
from ..sources.sinks import write_csv
from ..sources.tables import read_table

# Tells a null from an empty text.
NULL = "\\N"


def csv_table_roundtrip(spark: SparkSession, source_dir: str, table: str = "previous_application") -> DataFrame:
    """Write a table as headed CSV, then read it back through the cached
    CSV scan under the declared schema (one Parquet copy, reused on reruns)."""
    base = work_dir(spark, f"csv/{table}-{uuid.uuid4().hex[:8]}")
    write_csv(read_table(spark, source_dir, table), f"{base}/csv", int_cols=(), null_value=NULL)
    return cached_scan(spark, f"{base}/csv", f"{base}/parquet", table, schema_of(table), NULL)
