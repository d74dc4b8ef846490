"""Feature store: named feature sets that later jobs and experiments can
list, load and replace.

Each name is one folder holding versions (see :mod:`riskloom.sources.store`);
saving under an existing name adds a newer complete version, which replaces
the old one for every reader at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, name: str, df: DataFrame) -> str:
        return store.write_version(df, self.root, name)

    def load(self, name: str) -> DataFrame:
        path = store.latest_complete(self.spark, self.root, name)
        if path is None:
            raise KeyError(f"no complete feature set named {name!r}")
        return self.spark.read.parquet(path)

    def names(self) -> list[str]:
        return [n for n in store.list_dirs(self.spark, self.root)
                if store.latest_complete(self.spark, self.root, n) is not None]

    def listing(self) -> DataFrame:
        """One row per stored set: name, n_rows, n_columns (key included)."""
        rows = []
        for n in self.names():
            df = self.load(n)
            rows.append((n, df.count(), len(df.columns)))
        return self.spark.createDataFrame(rows, "name string, n_rows bigint, n_columns int") \
            .withColumn("n_rows", F.col("n_rows").cast("bigint"))
