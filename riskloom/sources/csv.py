"""Headed CSV sources: a typed scan, and a cached scan that converts a CSV
to a columnar copy once and reuses the complete copy afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import store


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, null_value: str = "",
             line_breaks: bool = True) -> DataFrame:
    """Headed CSV under a declared schema (inferred only when none is given;
    inference reads the data twice).  ``null_value`` is how the file writes a
    null.  One task reads each file; ``line_breaks=False`` splits large files,
    if no value holds a line break."""
    reader = (spark.read.option("header", True).option("mode", "FAILFAST").option("nullValue", null_value)
              .option("emptyValue", "").option("multiLine", line_breaks))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def cached_scan(spark: SparkSession, csv_path: str, root: str, name: str,
                schema: StructType | None = None, null_value: str = "") -> DataFrame:
    """The newest complete Parquet copy of ``name`` under ``root``, written
    from the CSV the first time (or after an incomplete attempt)."""
    path = store.latest_complete(spark, root, name)
    if path is None:
        path = store.write_version(csv_scan(spark, csv_path, schema, null_value), root, name)
    return spark.read.parquet(path)
