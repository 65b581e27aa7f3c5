"""Tables kept in parts, so a batch of changes rewrites only the parts it touches.

``PartitionedTable`` keeps a warehouse table partitioned by one column --
a calendar month, or a hash bucket of a key.  A merge reads only the touched
partitions (partition pruning), merges them with the batch, materialises the
result in the checkpoint folder and then replaces just those partitions
(dynamic partition overwrite), so no job reads files it is replacing and a
failed or retried merge leaves the old partitions whole.  The list of
touched partitions is bounded by the number of partitions, never by the
data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.operators.merge import split_by_batch_keys
from hearken.session import ensure_checkpoint_dir
from hearken.sources.warehouse import Warehouse

BUCKET = "bucket"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Adds a stable hash bucket of ``keys`` in ``[0, buckets)``."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


class PartitionedTable:
    """A warehouse table replaced one partition at a time."""

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType,
                 partition_column: str, cluster: bool | None = None):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.partition_column = partition_column
        # Hash buckets are sized by their count, so one task per bucket writes
        # one file per bucket.  Calendar months are not: a month of a large
        # log is far too big for one task, so month tables are not clustered.
        self.cluster = (partition_column == BUCKET) if cluster is None else cluster

    @property
    def spark(self):
        return self.warehouse.spark

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def has_layout(self) -> bool:
        """False when the stored files are not partitioned by the partition column
        (for instance after a full rebuild wrote the same table flat)."""
        try:
            stored = self.spark.read.parquet(self.warehouse.path(self.name))
        except AnalysisException:
            return True  # no data files yet
        return self.partition_column in stored.columns

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).parquet(self.warehouse.path(self.name))
                .select(*self.schema.names))

    def read_parts(self, values: Sequence) -> DataFrame:
        col = F.col(self.partition_column)
        present = [v for v in values if v is not None]
        cond = col.isin(*present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | col.isNull()
        return self.read().where(cond)

    def touched(self, batch: DataFrame) -> list:
        """Distinct partition values of ``batch`` (bounded by the partition count)."""
        return [r[0] for r in batch.select(self.partition_column).distinct().collect()]

    def overwrite(self, df: DataFrame) -> DataFrame:
        self.warehouse.overwrite(df.select(*self.schema.names), self.name,
                                 partition_by=[self.partition_column])
        return self.read()

    def replace(self, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for; others stay."""
        df = df.select(*self.schema.names)
        if self.cluster:
            # one task per bucket writes one file per bucket
            self.warehouse.replace_partitions(df, self.name, [self.partition_column],
                                              clustered=df.repartition(self.partition_column))
        else:
            self.warehouse.replace_partitions(df, self.name, [self.partition_column])

    def compact(self, values: Sequence | None = None) -> None:
        """Rewrite the given partitions (default: all) as few files each.

        Every merge adds a few small files to the partitions it touches;
        compaction folds them back.  The rows do not change.
        """
        if not self.exists():
            return
        rows = self.read_parts(values) if values is not None else self.read()
        arranged = (rows.repartition(self.partition_column) if self.cluster
                    else self.warehouse.clustered(rows, [self.partition_column]))
        arranged = materialise(arranged)
        self.warehouse.replace_partitions(arranged, self.name, [self.partition_column],
                                          clustered=arranged)

    def merge(self, batch: DataFrame,
              merge: Callable[[DataFrame, DataFrame], DataFrame],
              keys: Sequence[str] | None = None) -> list:
        """Merge ``batch`` into the touched partitions; returns their values.

        With ``keys`` (the merge's key), stored rows whose key the batch does
        not carry are copied through without being shuffled.
        """
        values = self.touched(batch)
        if not values:
            return values
        old = self.read_parts(values)
        parts = split_by_batch_keys(old, batch, keys) if keys and self.exists() else None
        if parts is None:
            merged = materialise(merge(old, batch).select(*self.schema.names))
            if self.exists():
                self.replace(merged)
            else:
                self.overwrite(merged)
            return values
        untouched, touched = parts
        # only the (small) merged rows move; one task per partition value
        merged = (merge(touched, batch).select(*self.schema.names)
                  .repartition(self.partition_column))
        rows = materialise(untouched.select(*self.schema.names).unionByName(merged))
        self.warehouse.replace_partitions(rows, self.name, [self.partition_column],
                                          clustered=rows)
        return values
