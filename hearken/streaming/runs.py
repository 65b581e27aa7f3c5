"""Streaming jobs over a folder of source tables, as run by a scheduler.

The call log of the folder is the stream's source.  The output tables are
placed in the warehouse by the source's identity, and the query's checkpoint
(progress and state) lives inside the same folder: a checkpoint describes
what its outputs already hold, so the two are created, kept and removed
together.  Running a job again over the same source resumes where it
stopped (and, once everything is consumed, returns the same final table
without reprocessing anything).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hearken.plans.context import JobContext
from hearken.sources.warehouse import Warehouse
from hearken.streaming import jobs as sj
from hearken.streaming.source import source_identity

# Bumped whenever a job's stored layout changes, so old checkpoints are not reused.
LAYOUT = "3"


def stream_run(spark: SparkSession, source_dir: str, job: str, max_files_per_trigger: int | None = None,
               others: tuple[str, ...] = ()) -> tuple[JobContext, sj.StreamRun]:
    """A run over the call log; ``others`` names the tables that the job also reads as streams."""
    ctx = JobContext.open(spark, source_dir)
    source = ctx.sources.path("campaign")
    identity = "\x00".join(source_identity(spark, ctx.sources.path(table)) for table in ("campaign", *others))
    key = hashlib.sha1(f"{identity}\x00{LAYOUT}".encode()).hexdigest()[:16]
    sink = Warehouse(spark, ctx.warehouse.path(f"streams/{job}/{key}"))
    checkpoint = sink.path("_checkpoint")
    return ctx, sj.StreamRun(spark, source, checkpoint, sink, max_files_per_trigger)


def streaming_call_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every call-log row in the raw call table, exactly once across restarts."""
    _, run = stream_run(spark, source_dir, "call_ingest")
    return sj.ingest_calls(run)


def streaming_call_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the latest version of every call as the call log streams in."""
    _, run = stream_run(spark, source_dir, "call_upsert")
    return sj.upsert_calls(run)


def streaming_call_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of call-log rows received."""
    _, run = stream_run(spark, source_dir, "call_count")
    return sj.count_calls(run)


def streaming_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls per calendar month and raw status, kept current from the stream."""
    _, run = stream_run(spark, source_dir, "status_counts")
    return sj.status_counts(run)


def streaming_completed_calls_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of completed calls per user."""
    _, run = stream_run(spark, source_dir, "completed_per_user")
    return sj.completed_per_user(run)


def streaming_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users with a completed call per month, kept current from the stream."""
    _, run = stream_run(spark, source_dir, "active_listeners")
    return sj.active_listeners(run)


def streaming_daily_volume_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls per deploy day, final once older than the lateness limit."""
    _, run = stream_run(spark, source_dir, "daily_volume")
    return sj.daily_volume(run)


def streaming_monthly_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard per user and month, maintained as calls stream in."""
    ctx, run = stream_run(spark, source_dir, "monthly_engagement")
    return sj.monthly_engagement(run, ctx).monthly.read()


def streaming_engagement_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly listening share and tier per user, maintained as calls stream in."""
    ctx, run = stream_run(spark, source_dir, "monthly_engagement")
    return sj.monthly_engagement(run, ctx).tiers.read()


def streaming_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier-by-tenure chart, maintained as calls stream in."""
    ctx, run = stream_run(spark, source_dir, "monthly_engagement")
    store = sj.monthly_engagement(run, ctx)
    return run.sink.read(store.chart_name)


def streaming_enrolled_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls with the start of their enrolment; others wait in a table of their own until it arrives."""
    ctx, run = stream_run(spark, source_dir, "enrolled_calls", others=("experience",))
    return sj.match_enrolments(run, ctx.sources.path("experience")).enrolled()
