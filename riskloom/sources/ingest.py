"""Validated ingest: read each delivered table under its declared schema,
check every value fits its type, and keep one columnar copy per table.

Copies are versioned folders with Spark's ``_SUCCESS`` marker (see
:mod:`riskloom.sources.store`).  A rerun reuses a table's newest complete
copy and rewrites only tables whose copy is missing or incomplete, so a run
stopped part-way and started again gives the same copies and results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from . import store
from .schemas import DDL, KEY_COLUMN, schema_of
from .tables import table_path


class ValidationError(ValueError):
    pass


def typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table with every column cast to its declared type; a value that
    does not fit raises :class:`ValidationError` for this table."""
    raw = spark.read.parquet(table_path(source_dir, name))
    declared = schema_of(name)
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise ValidationError(f"{name}: missing columns {missing}")
    casts, checks = [], []
    for f in declared.fields:
        src = F.col(f.name)
        if raw.schema[f.name].dataType == f.dataType:
            casts.append(src.alias(f.name))
            continue
        cast = src.try_cast(f.dataType)
        fits = cast.isNotNull()
        if isinstance(f.dataType, IntegralType) and isinstance(raw.schema[f.name].dataType, FractionalType):
            fits = fits & (cast.cast("double") == src.cast("double"))  # a cast cuts fractions off
        casts.append(cast.alias(f.name))
        checks.append(F.sum((src.isNotNull() & ~fits).cast("long")).alias(f.name))
    if checks:
        bad = raw.agg(*checks).first()
        failed = {c: bad[c] for c in bad.asDict() if bad[c]}
        if failed:
            raise ValidationError(f"{name}: values that do not fit their declared type: {failed}")
    return raw.select(*casts)


def ingest(spark: SparkSession, source_dir: str, root: str, tables: list[str] | None = None) -> dict[str, str]:
    """Store a validated copy of each table under ``root`` (reusing complete
    copies); returns the path of each table's copy."""
    paths = {}
    for name in tables or list(DDL):
        path = store.latest_complete(spark, root, name)
        if path is None:
            path = store.write_version(typed(spark, source_dir, name), root, name)
        paths[name] = path
    return paths


def ingest_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """table_name, row_count, null_key_rows, repeated_rows of each stored copy."""
    rows = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        r = df.agg(F.count(F.lit(1)).alias("n"), F.count(KEY_COLUMN[name]).alias("k")).first()
        distinct = df.distinct().count()
        rows.append((name, int(r["n"]), int(r["n"] - r["k"]), int(r["n"] - distinct)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, null_key_rows bigint, repeated_rows bigint")
