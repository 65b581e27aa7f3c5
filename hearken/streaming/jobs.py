"""Streaming jobs over the call log.

Three patterns are used:

* **Append** (``ingest_calls``, ``daily_volume``): the file sink commits each
  micro-batch atomically with its offsets, so a restart neither loses nor
  repeats rows.
* **Native state, small result** (``count_calls``, ``status_counts``): a
  streaming aggregation keeps its state in the checkpoint and the complete
  result, which is small, replaces the output table after each micro-batch.
* **Keyed merge** (``upsert_calls``, ``completed_per_user``,
  ``active_listeners``, ``monthly_engagement``): each micro-batch is merged
  into a warehouse table kept in partitions, rewriting only the partitions it
  touches.  Every merge is idempotent, so a micro-batch replayed after a
  failure changes nothing.

One job (``match_enrolments``) reads two tables as one stream, so a micro-batch may hold
rows of either or both.

Each job runs with the ``availableNow`` trigger by default: it processes
what has landed, in as many micro-batches as the source limits allow, and
stops.  Pass another trigger to keep it running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.functions.calendar import month_index
from hearken.operators.lessons import COMPLETED
from hearken.operators.merge import replace_by_key
from hearken.plans.context import MONTH_PARTITION, JobContext
from hearken.plans.enrolled import EnrolledCalls
from hearken.plans.incremental import MonthlyEngagementStore
from hearken.plans.merges import CurrentCalls
from hearken.plans.store import BUCKET, PartitionedTable, with_bucket
from hearken.sources.catalog import SOURCE_SCHEMAS
from hearken.sources.warehouse import Warehouse
from hearken.streaming.source import event_time, table_stream, utc_day

DEFAULT_BUCKETS = 64


@dataclass
class StreamRun:
    """Where a streaming job reads, keeps its checkpoint and writes."""

    spark: SparkSession
    source: str
    checkpoint: str
    sink: Warehouse
    max_files_per_trigger: int | None = None
    trigger: dict | None = None

    def stream(self) -> DataFrame:
        return table_stream(self.spark, self.source, max_files_per_trigger=self.max_files_per_trigger)

    def start(self, writer) -> None:
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(**(self.trigger or {"availableNow": True}))
        query = writer.start()
        if not self.trigger:
            query.awaitTermination()


def _overwrite(sink: Warehouse, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.overwrite(batch, name)
    return write


def _merge_into(table: PartitionedTable, merge, keys=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        # the batch is read more than once (touched partitions, keys, the merge)
        batch.persist()
        try:
            table.merge(batch, merge, keys)
        finally:
            batch.unpersist()
    return write


def _read_or_empty(sink: Warehouse, name: str, schema: str) -> DataFrame:
    if sink.exists(name):
        return sink.read(name)
    return sink.spark.createDataFrame([], schema)


# Append ----------------------------------------------------------------------

RAW_CALLS = "campaign_raw"


def ingest_calls(run: StreamRun) -> DataFrame:
    """Appends every call row unchanged to the raw call table."""
    writer = run.stream().writeStream.format("parquet").option("path", run.sink.path(RAW_CALLS))
    run.start(writer.outputMode("append"))
    return (run.spark.read.schema(SOURCE_SCHEMAS["campaign"]).parquet(run.sink.path(RAW_CALLS))
            if run.sink.exists(RAW_CALLS)
            else run.spark.createDataFrame([], SOURCE_SCHEMAS["campaign"]))


DAILY_VOLUME = "daily_call_volume"


def daily_volume(run: StreamRun, lateness: str = "7 days") -> DataFrame:
    """Calls per deploy day, emitted once the day is older than ``lateness``.

    The watermark trails the latest deploy time seen by ``lateness``; a day is
    final once the watermark passes its end, and rows arriving for a final
    day are dropped.  Rows without a deploy time have no day and are left out.
    """
    calls = (run.stream().where(F.col("deploy_datetime").isNotNull())
             .withColumn("event_time", event_time("deploy_datetime"))
             .withWatermark("event_time", lateness))
    days = (calls.groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("n_calls"))
            .select(utc_day("window.start").alias("day"), "n_calls"))
    writer = (days.writeStream.outputMode("append").format("parquet")
              .option("path", run.sink.path(DAILY_VOLUME)))
    run.start(writer)
    return _read_or_empty(run.sink, DAILY_VOLUME, "day date, n_calls bigint")


# Native state, small result ------------------------------------------------------

CALL_COUNT = "call_count"


def count_calls(run: StreamRun) -> DataFrame:
    """Running total of call rows received."""
    counts = run.stream().groupBy().agg(F.count(F.lit(1)).alias("n_calls"))
    run.start(counts.writeStream.outputMode("complete")
              .foreachBatch(_overwrite(run.sink, CALL_COUNT)))
    if run.sink.exists(CALL_COUNT):
        return run.sink.read(CALL_COUNT)
    return run.spark.createDataFrame([(0,)], "n_calls bigint")


STATUS_COUNTS = "call_status_counts"


def status_counts(run: StreamRun) -> DataFrame:
    """Calls per calendar month and raw status."""
    counts = (run.stream()
              .groupBy(month_index("deploy_datetime").alias("deploymonth_abs"), "status")
              .agg(F.count(F.lit(1)).alias("n_calls")))
    run.start(counts.writeStream.outputMode("complete")
              .foreachBatch(_overwrite(run.sink, STATUS_COUNTS)))
    return _read_or_empty(run.sink, STATUS_COUNTS,
                          "deploymonth_abs int, status string, n_calls bigint")


# Keyed merge ---------------------------------------------------------------------

def upsert_calls(run: StreamRun) -> DataFrame:
    """Keeps the latest version of every call, appending each micro-batch to a change log."""
    store = CurrentCalls(run.sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)
        store.compact()

    run.start(run.stream().writeStream.foreachBatch(write))
    return store.read()


COMPLETED_PER_USER = "completed_calls_per_user"


def completed_per_user(run: StreamRun, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Running count of completed calls per user.

    The counts live in the stream's state; each micro-batch emits the users
    whose count changed, with their full count, and those rows replace the
    stored ones.
    """
    schema = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("completed_calls", T.LongType()),
                           T.StructField(BUCKET, T.IntegerType())])
    table = PartitionedTable(run.sink, COMPLETED_PER_USER, schema, BUCKET)
    counts = (run.stream().where(F.col("status") == COMPLETED).groupBy("user_id")
              .agg(F.count("id").alias("completed_calls")))
    updates = with_bucket(counts, ["user_id"], buckets)
    run.start(updates.writeStream.outputMode("update").foreachBatch(
        _merge_into(table, lambda old, new: replace_by_key(old, new, ["user_id"]),
                    ["user_id"])))
    return table.read().select("user_id", "completed_calls")


ACTIVE_LISTENERS = "active_listener_months"


def active_listeners(run: StreamRun) -> DataFrame:
    """Distinct users with a completed call, and completed calls, per month.

    State holds one count per (month, user); the stored table keeps the same
    pairs by month, and the result is counted from it.
    """
    schema = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("n", T.LongType()),
                           T.StructField(MONTH_PARTITION, T.IntegerType())])
    table = PartitionedTable(run.sink, ACTIVE_LISTENERS, schema, MONTH_PARTITION)
    pairs = (run.stream().where((F.col("status") == COMPLETED)
                                & F.col("deploy_datetime").isNotNull())
             .groupBy(month_index("deploy_datetime").alias(MONTH_PARTITION), "user_id")
             .agg(F.count(F.lit(1)).alias("n")))
    run.start(pairs.writeStream.outputMode("update").foreachBatch(
        _merge_into(table, lambda old, new: replace_by_key(old, new,
                                                           [MONTH_PARTITION, "user_id"]),
                    [MONTH_PARTITION, "user_id"])))
    return (table.read().groupBy(MONTH_PARTITION)
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.sum("n").cast("bigint").alias("completed_calls")))


def monthly_engagement(run: StreamRun, ctx: JobContext) -> MonthlyEngagementStore:
    """Maintains mainfact, aggmonth, hmlmonth and the tier chart as calls arrive.

    Late calls update their own month.  The lookups are written anew when a run
    starts, so calls of enrolments made since the last run count, and every
    micro-batch of the run reads those same rows.  A run that ends refreshes the
    chart once, at its end; one that keeps running, after every micro-batch.
    """
    sink_ctx = JobContext(ctx.spark, ctx.sources, run.sink)
    store = MonthlyEngagementStore(sink_ctx, sink_ctx.write_lookups())
    keeps_running = bool(run.trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, chart=keeps_running)

    run.start(run.stream().writeStream.foreachBatch(write))
    if not store.tiers.exists():
        store.load(run.spark.createDataFrame([], SOURCE_SCHEMAS["campaign"]), chart=False)
    if not keeps_running:
        store.refresh_chart()
    return store


def match_enrolments(run: StreamRun, enrolment_source: str) -> EnrolledCalls:
    """Matches calls with enrolments as both arrive; calls wait until their enrolment does.

    Both tables are read by one query with one checkpoint, so calls and enrolments are never
    merged at the same time.  The two result tables are published when a run ends, or after
    every micro-batch of one that keeps running.
    """
    calls = run.stream().select(*EnrolledCalls.CALL_COLUMNS)
    enrolments = table_stream(run.spark, enrolment_source, "experience", run.max_files_per_trigger).select(
        *EnrolledCalls.ENROLMENT_COLUMNS)
    both = calls.select(F.struct("*").alias("call"), F.lit(None).cast(enrolments.schema).alias("enrolment")).unionByName(
        enrolments.select(F.lit(None).cast(calls.schema).alias("call"), F.struct("*").alias("enrolment")))
    store = EnrolledCalls(run.sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.merge(batch.where("call is not null").select("call.*"),
                        batch.where("enrolment is not null").select("enrolment.*"))
        finally:
            batch.unpersist()
        if run.trigger:
            store.publish()

    run.start(both.writeStream.foreachBatch(write))
    if not run.trigger:
        store.publish()
    return store
