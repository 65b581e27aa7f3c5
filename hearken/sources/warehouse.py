"""The reporting warehouse: named Parquet tables under one root folder.

Tables that others read are published in versions (``publish``).  Each version is
written once, to a folder of its own, and never changed.  A small marker file then makes
it the current one in a single step, so readers see the old table or the new one, and
those that opened the old one finish with it.  Versions stay until the files' owner
deletes them; ``superseded`` lists those that were replaced long enough ago.

Tables that a job keeps for itself by a partition column are changed in place, one
partition at a time (dynamic partition overwrite).  Jobs read what an earlier step wrote
instead of recomputing it, which cuts lineage and lets each step be retried on its own.

The root is the session setting ``hearken.warehouse.dir`` when present,
otherwise Spark's ``spark.sql.warehouse.dir``; on a cluster both name a
shared file system.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.sources import fs

WAREHOUSE_CONF = "hearken.warehouse.dir"

# Partition values (calendar months) a table is expected to hold; each gets
# about shuffle-partitions / this many files.
EXPECTED_PARTITION_VALUES = 32

# Inside a table's folder: one folder for each version, and empty files named
# NUMBER-VERSION, of which the greatest names the current version.  Spark skips names
# that start with an underscore.
VERSIONS, MARKERS = "_versions", "_current"


class WriteToInput(ValueError):
    """A job tried to overwrite a table that its own plan reads."""


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _norm(path: str) -> str:
    p = _strip_scheme(path)
    while p.startswith("//"):
        p = p[1:]
    return p.rstrip("/")


class Warehouse:
    """Named tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> Warehouse:
        root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, root)

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def location(self, name: str) -> str:
        """The folder that holds the rows of ``name`` now: its current version, if it has versions."""
        markers = fs.names(self.spark, self.path(f"{name}/{MARKERS}"))
        return self._version(name, max(markers)) if markers else self.path(name)

    def _version(self, name: str, marker: str) -> str:
        return self.path(f"{name}/{VERSIONS}/{marker.partition('-')[2]}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        """Whether the table was written.  A first version that never became current doesn't count."""
        location = self.location(name)
        return fs.exists(self.spark, location) and (
            location != self.path(name) or not fs.exists(self.spark, self.path(f"{name}/{VERSIONS}")))

    def _guard(self, df: DataFrame, name: str) -> None:
        target = _norm(self.path(name)) + "/"
        for f in df.inputFiles():
            if _norm(f).startswith(target):
                raise WriteToInput(f"table {name!r} is read by the plan that would overwrite it")

    def clustered(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Group rows by partition value before a partitioned write.

        Without this every task writes one file per partition value it holds,
        so a table gets tasks x values files.  Rows are hashed on the
        partition columns plus a salt of the row, giving each value about
        ``shuffle partitions / EXPECTED_PARTITION_VALUES`` files: one value is
        never forced into a single task, and the file count stays bounded.
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        salts = max(1, parts // EXPECTED_PARTITION_VALUES)
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
        return df.repartition(*[F.col(c) for c in partition_by], salt)

    def overwrite(self, df: DataFrame, name: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table."""
        self._guard(df, name)
        if partition_by:
            df = self.clustered(df, partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def publish(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Make the rows of ``df`` the new version of table ``name`` and return that version.

        ``df`` may read the version it replaces.  Of jobs that publish one table at the same
        time, one comes last, and each gets back the rows that it wrote.
        """
        version = uuid.uuid4().hex
        folder = self.path(f"{name}/{VERSIONS}/{version}")
        if partition_by:
            self.clustered(df, partition_by).write.partitionBy(*partition_by).parquet(folder)
        else:
            df.write.parquet(folder)
        markers = fs.names(self.spark, self.path(f"{name}/{MARKERS}"))
        number = int(max(markers).partition("-")[0]) + 1 if markers else 1
        fs.touch(self.spark, self.path(f"{name}/{MARKERS}/{number:012d}-{version}"))
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def superseded(self, name: str, hours: float) -> list[str]:
        """Folders of versions of ``name`` that were replaced at least ``hours`` ago, oldest first.

        No reader that finishes within that time still needs them.  Versions of runs that
        failed before making theirs current aren't listed.
        """
        folder = self.path(f"{name}/{MARKERS}")
        markers = sorted(fs.names(self.spark, folder))
        before = 1000 * (time.time() - 3600 * hours)
        return [self._version(name, old) for old, new in zip(markers, markers[1:])
                if fs.file_stamp(self.spark, f"{folder}/{new}")[0] <= before]

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str],
                           clustered: DataFrame | None = None) -> DataFrame:
        """Replace only the partitions of ``name`` that ``df`` has rows for.

        ``df`` may read the partitions it replaces: dynamic partition
        overwrite stages the new files and swaps them in at job commit, once
        every task has finished reading.  ``clustered`` is ``df`` already
        arranged for writing, when the caller has a better arrangement.
        """
        rows = clustered if clustered is not None else self.clustered(df, partition_by)
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def register_views(self, names: Sequence[str]) -> None:
        """Name stored tables as temporary views, for ``spark.sql`` users."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def save_catalog_table(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` and point catalog table ``name`` to the new version.

        The table is external, so a new session that has never seen the catalog entry can
        replace it too.
        """
        stored = self.publish(df, name)
        location = self.location(name)
        if self.spark.catalog.tableExists(name) and self.spark.table(name).schema == stored.schema:
            self.spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            self.spark.catalog.createTable(name, location, "parquet", stored.schema)
        return self.spark.table(name)
