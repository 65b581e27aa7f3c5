"""Keyed merges are idempotent and order-free."""

import pytest
from pyspark.sql import functions as F

from hearken.operators import dimensions as dims
from hearken.operators.merge import latest_versions, merge_latest, replace_by_key
from hearken.plans.incremental import MonthlyEngagementStore
from hearken.plans.context import JobContext
from hearken.plans.merges import CurrentCalls, ProgramStarts, replay
from hearken.operators import listening as lg
from hearken.sources.catalog import read_source
from hearken.sources.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def calls(spark, small_dir):
    return read_source(spark, small_dir, "campaign")


def test_latest_versions_one_row_per_id(calls):
    cur = latest_versions(calls)
    assert cur.count() == calls.select("id").distinct().count()
    joined = cur.join(calls.groupBy("id").agg(F.max("updated_on").alias("m")), "id")
    assert joined.where(F.col("updated_on") != F.col("m")).count() == 0


def test_merge_latest_replay_changes_nothing(calls):
    once = merge_latest(calls.limit(0), calls)
    assert rows(merge_latest(once, calls)) == rows(once)


def test_current_calls_any_split_and_order(spark, calls, tmp_path):
    store = CurrentCalls(Warehouse(spark, str(tmp_path)))
    parts = calls.randomSplit([1.0, 1.0, 1.0], seed=7)
    for p in reversed(parts):
        store.merge(p)
    store.merge(parts[1])  # replayed batch
    assert rows(store.read()) == rows(latest_versions(calls))


def test_program_starts_merge_any_order(spark, small_dir, tmp_path):
    exp = read_source(spark, small_dir, "experience")
    store = ProgramStarts(Warehouse(spark, str(tmp_path)), buckets=4)
    batches = list(replay(exp, "created_on", months=3))
    for b in reversed(batches):
        store.merge(b)
    store.merge(batches[0])
    assert rows(store.read()) == rows(dims.program_starts(exp))


def test_replay_covers_every_row_once(calls):
    total = sum(b.count() for b in replay(calls, "updated_on", months=4))
    assert total == calls.count()


def test_replace_by_key(spark):
    stored = spark.createDataFrame([(1, 5), (2, 6)], "k bigint, v bigint")
    updates = spark.createDataFrame([(2, 9), (3, 1)], "k bigint, v bigint")
    assert rows(replace_by_key(stored, updates, ["k"])) == [(1, 5), (2, 9), (3, 1)]


def test_incremental_store_equals_full_rebuild(spark, small_dir, calls, tmp_path):
    ctx = JobContext.open(spark, small_dir, str(tmp_path / "wh"))
    store = MonthlyEngagementStore(ctx, ctx.write_lookups())
    a, b, c = calls.randomSplit([2.0, 1.0, 1.0], seed=3)
    store.load(a)
    touched = store.apply(b)
    assert touched
    store.apply(c)
    store.apply(c)  # replay
    assert store.apply(calls.limit(0)) == []
    store.compact()
    full = lg.engagement_tiers(lg.monthly_listening(ctx.listening_fact()))
    assert rows(store.tiers.read()) == rows(full)
    assert rows(ctx.warehouse.read(store.chart_name)) == rows(lg.tier_counts(full))


def grow(spark, source_dir, folder, table, part):
    """Write the source tables to ``folder``, of ``table`` only the rows of ``part``."""
    for name in ("channel", "partner", "programseq", "content", "users", "experience", "campaign"):
        rows_of = spark.read.parquet(f"{source_dir}/{name}.parquet")
        if name == table:
            rows_of = rows_of.where(part)
        rows_of.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("table", ["campaign", "experience"])
def test_late_rows_with_old_timestamps_are_merged(spark, small_dir, tmp_path, table):
    from hearken.plans import merges

    job = {"campaign": merges.call_fact_upsert, "experience": merges.program_starts_merge}[table]
    want = {"campaign": latest_versions, "experience": dims.program_starts}[table]
    folder, root = str(tmp_path / "sources"), str(tmp_path / "wh")
    for part in ("id % 2 = 0", "true", "true"):  # the last run brings nothing new
        grow(spark, small_dir, folder, table, part)
        ctx = JobContext.open(spark, folder, root)
        got = job(ctx)
        assert rows(got) == rows(want(getattr(ctx.sources, table)))
    if table == "experience":
        assert ctx.warehouse.read("program_experience").columns == ["user_id", "program_id", "prog_start"]


def test_incremental_refresh_touches_only_months_with_new_calls(spark, small_dir, tmp_path):
    import glob

    from hearken.plans.incremental import incremental_month_refresh

    folder, root = str(tmp_path / "sources"), str(tmp_path / "wh")
    files = lambda: {t: set(glob.glob(f"{root}/by_month/{t}/*/*.parquet")) for t in ("mainfact", "aggmonth", "hmlmonth")}
    old_month = "NOT (year(deploy_datetime) = 2019 AND month(deploy_datetime) = 3) OR deploy_datetime IS NULL"
    seen = []
    for part in (old_month, "true", "true"):
        grow(spark, small_dir, folder, "campaign", part)
        ctx = JobContext.open(spark, folder, root)
        full = lg.engagement_tiers(lg.monthly_listening(ctx.listening_fact()))
        assert rows(incremental_month_refresh(ctx)) == rows(full)
        seen.append(files())
    assert seen[1] == seen[2]
    for table, before in seen[0].items():
        changed = {path.split("/")[-2] for path in before ^ seen[1][table]}
        assert len(changed) == 1, changed


def test_jobs_share_a_warehouse_at_the_same_time(spark, small_dir, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from hearken.operators import lessons as ls
    from hearken.plans import refresh
    from hearken.plans.context import PROGRAM_LENGTHS

    root = str(tmp_path / "wh")
    ctx = lambda: JobContext.open(spark, small_dir, root)
    lengths = lambda: [rows((c := ctx()).write(c.lookups.program_lengths, PROGRAM_LENGTHS)) for _ in range(6)]
    with ThreadPoolExecutor(3) as pool:
        pace = pool.submit(lambda: rows(refresh.lesson_pace_refresh(ctx())))
        chart = pool.submit(lambda: rows(refresh.engagement_warehouse_refresh(ctx())))
        many = pool.submit(lengths)
    want = ctx()
    assert all(r == rows(want.lookups.program_lengths) for r in many.result())
    fact = ls.completed_call_fact(want.sources.campaign, want.sources.programseq, want.enrolled())
    progress = ls.cumulative_progress(ls.program_month_totals(ls.call_fact_months(fact)))
    assert pace.result() == rows(ls.pace_tiers(progress))
    assert chart.result() == rows(lg.tier_counts(lg.engagement_tiers(lg.monthly_listening(want.listening_fact()))))
    assert rows(want.warehouse.read(PROGRAM_LENGTHS)) == rows(want.lookups.program_lengths)


def test_call_backfill_is_repeatable(spark, small_dir, calls, tmp_path):
    from hearken.plans import merges

    ctx = JobContext.open(spark, small_dir, str(tmp_path / "wh"))
    first = rows(merges.call_fact_upsert(ctx, months=8))
    assert first == rows(latest_versions(calls))
    assert rows(merges.call_fact_upsert(ctx, months=8)) == first


def test_backfill_restarts_when_its_table_is_gone(spark, small_dir, calls, tmp_path):
    from hearken.plans import merges
    from hearken.plans.context import CURRENT_CALLS

    ctx = JobContext.open(spark, small_dir, str(tmp_path / "wh"))
    want = rows(latest_versions(calls))
    assert rows(merges.call_fact_upsert(ctx, months=12)) == want
    from hearken.sources import fs
    fs.delete(spark, ctx.warehouse.path(CURRENT_CALLS))  # the test's own scratch table
    assert rows(merges.call_fact_upsert(ctx, months=12)) == want


def test_small_batches_rewrite_nothing_until_changes_are_large(spark, calls, tmp_path):
    import glob
    import os

    store = CurrentCalls(Warehouse(spark, str(tmp_path)))
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)}
    most, few = calls.where("id % 50 > 0"), calls.where("id % 50 = 0")
    store.merge(most)
    assert store.compact() and not store.compact()  # nothing is left to fold in
    opened, before = store.read(), files()
    store.merge(few)
    store.merge(few)  # replayed batch
    assert before.items() <= files().items() and not store.compact()
    assert rows(store.read()) == rows(latest_versions(calls))
    assert store.compact(share=0.001)
    assert rows(store.read()) == rows(latest_versions(calls))
    assert rows(opened) == rows(latest_versions(most))  # a reader of the old version goes on
    assert store.unseen(calls).isEmpty()


def test_compaction_of_buckets_keeps_rows_and_folds_files(spark, small_dir, tmp_path):
    import glob

    exp = read_source(spark, small_dir, "experience")
    store = ProgramStarts(Warehouse(spark, str(tmp_path)), buckets=4)
    for part in exp.randomSplit([1.0] * 6, seed=11):
        store.merge(part)
    before = rows(store.read())
    files = lambda: len(glob.glob(str(tmp_path / "program_experience" / "bucket=*" / "*.parquet")))
    many = files()
    store.table.compact()
    assert rows(store.read()) == before == rows(dims.program_starts(exp))
    assert files() <= 4 < many
