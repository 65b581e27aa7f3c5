"""Streaming jobs consume a call log that lands in several files, with a restart
in between, and must end where the batch operators end."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearken.operators import lessons as ls
from hearken.operators import listening as lg
from hearken.operators import reports as rp
from hearken.operators.merge import latest_versions
from hearken.plans.context import JobContext
from hearken.sources.catalog import read_source
from hearken.sources.warehouse import Warehouse
from hearken.streaming import jobs as sj

PARTS = 5


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def calls(spark, small_dir):
    return read_source(spark, small_dir, "campaign")


@pytest.fixture(scope="module")
def landing(spark, calls, tmp_path_factory):
    """The call log cut into PARTS files in stored (updated_on) order."""
    root = tmp_path_factory.mktemp("landing")
    w = Window.orderBy("updated_on", "id")
    numbered = calls.withColumn("part", F.ntile(PARTS).over(w))
    folders = []
    for i in range(1, PARTS + 1):
        out = str(root / f"part{i}")
        numbered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(out)
        folders.append(out)
    return folders


def land(folders, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for i, src in enumerate(folders[:upto]):
        for f in os.listdir(src):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(dest, f"p{i}-{f}")):
                os.link(os.path.join(src, f), os.path.join(dest, f"p{i}-{f}"))


def run_twice(spark, folders, tmp_path, job, **kw):
    """Lands three parts, runs, lands the rest, runs again from the checkpoint."""
    src = str(tmp_path / "incoming")
    run = sj.StreamRun(spark, src, str(tmp_path / "checkpoint"),
                       Warehouse(spark, str(tmp_path / "sink")), max_files_per_trigger=1)
    land(folders, src, 3)
    first = job(run, **kw)
    land(folders, src, PARTS)
    return first, job(run, **kw)


def test_ingest_keeps_the_multiset(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.ingest_calls)
    assert rows(out) == rows(calls)
    again = sj.ingest_calls(sj.StreamRun(spark, str(tmp_path / "incoming"),
                                         str(tmp_path / "checkpoint"),
                                         Warehouse(spark, str(tmp_path / "sink"))))
    assert again.count() == calls.count()


def test_upsert_keeps_latest_versions(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.upsert_calls)
    assert rows(out) == rows(latest_versions(calls))


def test_call_count(spark, landing, calls, tmp_path):
    first, out = run_twice(spark, landing, tmp_path, sj.count_calls)
    assert out.first()["n_calls"] == calls.count()


def test_status_counts(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.status_counts)
    want = calls.groupBy(lg.month_index("deploy_datetime").alias("m"), "status").count()
    assert rows(out) == rows(want)


def test_completed_per_user(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.completed_per_user, buckets=8)
    assert rows(out) == rows(ls.completed_calls_per_user(calls))


def test_active_listeners(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.active_listeners)
    assert rows(out) == rows(rp.monthly_active_listeners(calls))


def test_monthly_engagement_matches_full_rebuild(spark, landing, small_dir, tmp_path):
    ctx = JobContext.open(spark, small_dir, str(tmp_path / "wh"))
    src = str(tmp_path / "incoming")
    run = sj.StreamRun(spark, src, str(tmp_path / "checkpoint"),
                       Warehouse(spark, str(tmp_path / "sink")), max_files_per_trigger=2)
    land(landing, src, 2)
    sj.monthly_engagement(run, ctx)
    land(landing, src, PARTS)
    store = sj.monthly_engagement(run, ctx)
    full_tiers = lg.engagement_tiers(lg.monthly_listening(ctx.listening_fact()))
    assert rows(store.tiers.read()) == rows(full_tiers)
    assert rows(store.monthly.read()) == rows(lg.monthly_listening(ctx.listening_fact()))
    assert rows(run.sink.read(store.chart_name)) == rows(lg.tier_counts(full_tiers))


def test_daily_volume_single_batch_is_exact(spark, small_dir, calls, tmp_path):
    run = sj.StreamRun(spark, f"{small_dir}/campaign.parquet", str(tmp_path / "ck"),
                       Warehouse(spark, str(tmp_path / "sink")))
    out = {r["day"]: r["n_calls"] for r in sj.daily_volume(run, lateness="7 days").collect()}
    dated = calls.where(F.col("deploy_datetime").isNotNull())
    last = dated.agg(F.max("deploy_datetime")).first()[0]
    counts = {r["day"]: r["count"] for r in
              dated.groupBy(F.to_date("deploy_datetime").alias("day")).count().collect()}
    import datetime as dt
    watermark = last - dt.timedelta(days=7)
    final = {day: n for day, n in counts.items()
             if dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) <= watermark}
    assert out == final


def test_daily_volume_drops_only_late_rows(spark, landing, calls, tmp_path):
    _, out = run_twice(spark, landing, tmp_path, sj.daily_volume, lateness="2 days")
    counts = {r["day"]: r["count"] for r in calls.where(F.col("deploy_datetime").isNotNull())
              .groupBy(F.to_date("deploy_datetime").alias("day")).count().collect()}
    got = {r["day"]: r["n_calls"] for r in out.collect()}
    assert got and all(0 < n <= counts[day] for day, n in got.items())


def test_scheduled_runs_keep_checkpoint_with_their_tables(spark, small_dir, calls, tmp_path):
    from hearken.sources.warehouse import WAREHOUSE_CONF
    from hearken.streaming import runs

    before = spark.conf.get(WAREHOUSE_CONF, None)
    try:
        for name in ("first", "second"):
            spark.conf.set(WAREHOUSE_CONF, str(tmp_path / name))
            assert runs.streaming_call_count(spark, small_dir).first()["n_calls"] == calls.count()
            # a rerun resumes from the checkpoint: nothing is counted twice
            assert runs.streaming_call_count(spark, small_dir).first()["n_calls"] == calls.count()
    finally:
        if before is None:
            spark.conf.unset(WAREHOUSE_CONF)
        else:
            spark.conf.set(WAREHOUSE_CONF, before)
