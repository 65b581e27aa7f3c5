"""Written steps between Spark jobs: they cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hearken.session import checkpoint_root


class Steps:
    """Parquet tables of one run, in a new folder under the session's checkpoint folder.

    That folder is the one ``spark.checkpoint.dir`` names, which all executors share.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, table: DataFrame, name: str) -> DataFrame:
        """Write ``table`` under a name new to this run and return it as read back."""
        table.write.parquet(self.folder(name))
        return self.spark.read.schema(table.schema).parquet(self.folder(name))

    def write_alone(self, table: DataFrame, name: str) -> DataFrame:
        """``write`` that deletes its shuffle files when done, where a job's steps would fill the disks."""
        cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(cleanup, "false")
        self.spark.conf.set(cleanup, "true")
        try:
            return self.write(table, name)
        finally:
            self.spark.conf.set(cleanup, before)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and nothing will read again."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.folder(name))
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
