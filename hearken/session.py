"""Session settings the jobs rely on, and where they keep checkpoints.

``configure`` only sets what is unset, so a cluster's own settings win.
Checkpoints go to ``spark.checkpoint.dir`` (a shared folder on a cluster);
when a session has none, a folder under the warehouse root is used, never a
machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hearken.sources.warehouse import Warehouse

# Settings that matter for the joins and aggregations of the warehouse.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Enable adaptive execution and skew-join splitting unless set otherwise."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "hearken",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session for command-line runs; on a cluster pass no master."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Base folder for checkpoints: ``spark.checkpoint.dir`` or the warehouse."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return Warehouse.for_session(spark).path("_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps a directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()

