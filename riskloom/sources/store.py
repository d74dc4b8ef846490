"""Versioned folders with completion markers.

A table is stored as ``<root>/<name>/v-<time>-<id>/`` and counts only once
Spark has written its ``_SUCCESS`` marker.  Readers take the newest complete
version, so a writer stopped part-way, or a replacement in progress, is
never seen half-written; a rerun simply writes a new version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def latest_complete(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest version of ``name`` that has its marker."""
    base = f"{root.rstrip('/')}/{name}"
    for version in reversed(list_dirs(spark, base)):
        if version.startswith("v-") and exists(spark, f"{base}/{version}/_SUCCESS"):
            return f"{base}/{version}"
    return None


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of ``name``; returns its path."""
    path = f"{root.rstrip('/')}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
