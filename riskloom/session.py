"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime coalescing and skew splits,
# UTC timestamps and Arrow for the few pandas boundaries.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A local session with the defaults above; for tests and quick runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint root folder.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local-mode session without that setting gets a fresh
    folder of its own, since there the driver's disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # the context keeps checkpoints in a random sub-folder of the root
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="riskloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for written intermediate tables, beside the checkpoints."""
    return f"{ensure_checkpoint_dir(spark)}/riskloom-work/{name}"


def unique_dir(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, for one-off intermediate results."""
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")


def stored(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage
    (use with ``DataFrame.transform``)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
