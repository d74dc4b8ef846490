"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that has fewer partitions than the session's
    parallelism (a small file read as one split), so wide row-wise work
    before the first shuffle uses every core.  Large inputs already have more splits
    than cores and are left as read; filters and column pruning still reach
    the scan below the repartition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table, as stored (Parquet keeps the declared types)."""
    return spark.read.parquet(table_path(source_dir, name))


def applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled and unlabelled applicants as one frame; TARGET is null for the
    unlabelled ones, which is how the feature matrix marks rows to score."""
    train = read_table(spark, source_dir, "application_train")
    test = read_table(spark, source_dir, "application_test")
    # applicant jobs compute many row-wise features before any shuffle
    return spread(train.unionByName(test.withColumn("TARGET", F.lit(None).cast("int"))))


def applications_with_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`applications`, plus ``is_test`` = 1 for rows of the test table."""
    train = read_table(spark, source_dir, "application_train").withColumn("is_test", F.lit(0))
    test = (
        read_table(spark, source_dir, "application_test")
        .withColumn("TARGET", F.lit(None).cast("int"))
        .withColumn("is_test", F.lit(1))
    )
    return train.unionByName(test)
