"""Fitted parts: statistics, codes and vocabularies that outlive the job that fitted them.

A feature job asks for each part by name.  While fitting, the part is computed from the
rows at hand and stored; later, the stored part is applied to rows that were not
there, and nothing is fitted again.  All parts of one fit appear at once: their
index is written last, as a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import store

# Takes a part's name and what computes it.
Part = Callable[[str, Callable[[], DataFrame]], DataFrame]


def fresh(name: str, fit: Callable[[], DataFrame]) -> DataFrame:
    """Fit a part from the rows at hand and store nothing."""
    return fit()


class FittedParts:
    """The parts of one fit, in a folder of their own below ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.fitting = folder is None
        self.folder = folder or f"{self.root}/parts/{uuid.uuid4().hex}"

    @classmethod
    def load(cls, spark: SparkSession, root: str, name: str) -> FittedParts:
        path = store.latest_complete(spark, root, name)
        if path is None:
            raise KeyError(f"nothing fitted under {name!r}")
        return cls(spark, root, spark.read.parquet(path).first()["folder"])

    def __call__(self, name: str, fit: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if self.fitting:
            fit().write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, name: str) -> None:
        """Make this fit the current one of ``name`` for all later loads."""
        store.write_version(self.spark.createDataFrame([(self.folder,)], "folder string"), self.root, name)
