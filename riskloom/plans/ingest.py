"""Validated ingest of the ten delivered credit tables into columnar copies."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.ingest import ingest, ingest_report


def raw_table_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every table (reusing complete copies) and report row counts,
    rows with a null identifying column and exact repeats per table."""
    # copies of different sources never mix: the folder is keyed by the source path
    root = root or work_dir(spark, "ingest/" + hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16])
    return ingest_report(spark, ingest(spark, source_dir, root))
