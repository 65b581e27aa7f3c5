"""Keyed tables kept current by merging batches of changed rows.

* ``CurrentCalls``   -- the latest version of every call, keyed by call id.
* ``ProgramStarts``  -- the earliest start date per user and program.

Calls are kept as a change log.  Starts are partitioned by a hash bucket of
their key, so a batch rewrites only the buckets it touches.  Merges are
idempotent and order-free: replaying a batch changes nothing, and any split
of the rows into batches ends at the same table.

``replay`` feeds a table's rows in time-ordered batches, which is how a
backfill brings a fresh table up to date; ``MergedRows`` remembers what a
table holds, so later runs merge only new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.operators.merge import CALL_COLUMNS, latest_versions, merge_earliest
from hearken.plans.context import CURRENT_CALLS, PROGRAM_STARTS, JobContext
from hearken.plans.store import BUCKET, PartitionedTable, materialise, with_bucket
from hearken.sources import fs
from hearken.sources.catalog import SOURCE_SCHEMAS
from hearken.sources.warehouse import Warehouse

DEFAULT_BUCKETS = 64


class ChangeLog:
    """A table with one row per key, to which changed rows are appended.

    Changes are new files beside a published table; no stored file is rewritten.  Reading
    resolves both to one row per key with ``resolve``, which must give the same row in any
    order and for any repetition of the changes.  Once the changes are large beside the table,
    ``compact`` publishes what they resolve to as its next version, so all compactions together
    write the table a bounded number of times for each time it doubles.  One writer at a time.
    """

    CHANGES = "_changes"  # lies inside the version that the changes belong to

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType,
                 resolve: Callable[[DataFrame], DataFrame]):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.resolve = resolve

    def restart(self, source: str = "") -> None:
        """Start with no rows, to be filled from ``source``."""
        spark = self.warehouse.spark
        self.warehouse.publish(spark.createDataFrame([], self.schema), self.name)
        self.warehouse.publish(spark.createDataFrame([(source,)], "source string"), f"{self.name}_source")

    def holds(self, source: str) -> bool:
        """Whether the table was filled from this source."""
        listed = f"{self.name}_source"
        return (self.warehouse.exists(self.name) and self.warehouse.exists(listed)
                and self.warehouse.read(listed).first()["source"] == source)

    def _changes(self) -> str:
        return f"{self.warehouse.location(self.name)}/{self.CHANGES}"

    def merge(self, batch: DataFrame) -> None:
        """Append what a batch of rows resolves to."""
        if not self.warehouse.exists(self.name):
            self.restart()
        self.resolve(batch.select(*self.schema.names)).write.mode("append").parquet(self._changes())

    def stored(self) -> DataFrame:
        """Every row of table and changes, several for some keys."""
        if not self.warehouse.exists(self.name):
            return self.warehouse.spark.createDataFrame([], self.schema)
        reader, folders = self.warehouse.spark.read.schema(self.schema), [self.warehouse.location(self.name)]
        if fs.exists(self.warehouse.spark, self._changes()):
            folders.append(self._changes())
        return reduce(DataFrame.unionByName, [reader.parquet(folder) for folder in folders])

    def read(self) -> DataFrame:
        if not self.warehouse.exists(self.name):
            return self.warehouse.spark.createDataFrame([], self.schema)
        return self.resolve(self.stored()) if fs.exists(self.warehouse.spark, self._changes()) else self.stored()

    def compact(self, share: float = 0.25) -> bool:
        """Fold the changes in if their files hold more than ``share`` of the table's bytes; tells whether it did."""
        spark, changes = self.warehouse.spark, fs.size(self.warehouse.spark, self._changes())
        if not changes or changes <= share * (fs.size(spark, self.warehouse.location(self.name)) - changes):
            return False
        self.warehouse.publish(self.read(), self.name)
        return True


class CurrentCalls(ChangeLog):
    """The current version of every call."""

    def __init__(self, warehouse: Warehouse, name: str = CURRENT_CALLS):
        super().__init__(warehouse, name, SOURCE_SCHEMAS["campaign"], latest_versions)

    def unseen(self, calls: DataFrame) -> DataFrame:
        """Rows of ``calls`` that are newer than the stored version of their call, or of a new call."""
        stored = self.stored().groupBy("id").agg(F.max("updated_on").alias("stored_on"))
        return (calls.join(stored, "id", "left")
                .where(F.col("stored_on").isNull() | (F.col("updated_on") > F.col("stored_on"))).select(*CALL_COLUMNS))


class ProgramStarts:
    """Earliest non-NULL start date per (user_id, program_id), merged batch by batch."""

    KEYS = ("user_id", "program_id")

    def __init__(self, warehouse: Warehouse, name: str = PROGRAM_STARTS,
                 buckets: int = DEFAULT_BUCKETS):
        schema = T.StructType([T.StructField("user_id", T.LongType()),
                               T.StructField("program_id", T.LongType()),
                               T.StructField("prog_start", T.DateType()),
                               T.StructField(BUCKET, T.IntegerType())])
        self.table = PartitionedTable(warehouse, name, schema, BUCKET)
        self.buckets = buckets

    def merge(self, experience_rows: DataFrame) -> None:
        rows = with_bucket(experience_rows.select(*self.KEYS, "start_date"), list(self.KEYS),
                           self.buckets)
        self.table.merge(rows, lambda old, new: merge_earliest(
            old, new, [*self.KEYS, BUCKET], "prog_start", source="start_date"),
            keys=list(self.KEYS))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.KEYS, "prog_start")


def _ntz(t: dt.datetime):
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def replay(rows: DataFrame, time_column: str, months: int = 6) -> Iterator[DataFrame]:
    """The rows in batches of ``months`` calendar months of ``time_column``, in order.

    Rows with a NULL time come with the first batch.  Only the range of the column is
    brought to the driver.
    """
    lo, hi = rows.agg(F.min(time_column), F.max(time_column)).first()
    t = F.col(time_column)
    if lo is None:
        yield rows
        return
    start = dt.datetime(lo.year, lo.month, 1)
    first = True
    while start <= hi:
        m = start.year * 12 + start.month - 1 + months
        end = dt.datetime(m // 12, m % 12 + 1, 1)
        cond = (t >= _ntz(start)) & (t < _ntz(end))
        yield rows.where(cond | t.isNull()) if first else rows.where(cond)
        first, start = False, end


class MergedRows:
    """Which source rows a maintained table already holds, by key.

    Kept as a table beside the maintained one.  A run merges only rows that are not listed,
    however old their timestamps, and lists them afterwards; merges are idempotent, so a run
    that stops in between repeats its last batch.  A different source starts afresh.
    """

    def __init__(self, warehouse: Warehouse, table: str, source: str, keys: Sequence[str]):
        self.warehouse = warehouse
        self.name = f"{table}_merged_rows"
        self.source = source
        self.keys = list(keys)

    def started(self) -> bool:
        """Whether the maintained table was filled from this source."""
        if not self.warehouse.exists(self.name):
            return False
        row = self.warehouse.read(self.name).select("source").first()
        return row is not None and row["source"] == self.source

    def new(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.warehouse.read(self.name), self.keys, "left_anti").select(*rows.columns)

    def record(self, rows: DataFrame, first: bool = False) -> None:
        listed = rows.select(*self.keys, F.lit(self.source).alias("source"))
        if first:
            self.warehouse.overwrite(listed, self.name)
        else:
            self.warehouse.append(listed, self.name)


def _merge_new(store, merged: MergedRows, rows: DataFrame, time_column: str, months: int) -> None:
    if not merged.started() or not store.table.exists():
        store.table.overwrite(store.table.spark.createDataFrame([], store.table.schema))
        merged.record(rows.limit(0), first=True)
    else:
        rows = materialise(merged.new(rows))
    if rows.isEmpty():
        return
    for batch in replay(rows, time_column, months):
        store.merge(batch)
        merged.record(batch)


def call_fact_upsert(ctx: JobContext, months: int = 6) -> DataFrame:
    """Brings the current-call table up to date from the call log, in updated_on batches.

    Only rows newer than the stored calls are appended, so a run that was stopped goes on
    after its last batch.
    """
    store, source = CurrentCalls(ctx.warehouse), ctx.sources.path("campaign")
    if not store.holds(source):
        store.restart(source)
    with ctx.step(store.unseen(ctx.sources.campaign)) as rows:
        for batch in () if rows.isEmpty() else replay(rows, "updated_on", months):
            store.merge(batch)
    store.compact()
    return store.read()


def program_starts_merge(ctx: JobContext, months: int = 6) -> DataFrame:
    """Keeps the earliest starts current from new enrolment rows and publishes
    them as program_experience."""
    store = ProgramStarts(ctx.warehouse, PROGRAM_STARTS + "_by_key")
    merged = MergedRows(ctx.warehouse, store.table.name, ctx.sources.path("experience"), ["id"])
    _merge_new(store, merged, ctx.sources.experience, "created_on", months)
    return ctx.write(store.read(), PROGRAM_STARTS)
