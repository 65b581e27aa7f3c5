"""Hand-worked cases of corrections, lesson outcomes, phone numbers and late records.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from hearken.operators import closing, corrections, phones, schedule
from hearken.plans.context import LISTEN_RATE_CONF, JobContext
from hearken.plans.refresh import corrected_listening_refresh, schedule_reconciliation
from hearken.sources.catalog import SCHEMAS
from tests import fixtures
from tests.fixtures import d, ts


def table(spark, name, *rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def listed(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def call(id, when, status="completed", updated=None, **more):
    return dict(dict(id=id, user_id=1, program_id=7, programseq_id=1, content_id=100, deploy_datetime=ts(when),
                     attempted_timestamp=ts(when), status=status, listen_secs=50, updated_on=ts(updated or when)), **more)


CORRECTIONS = [
    dict(id=1, call_id=1, listen_secs_corrected=10, corrected_on=ts("2020-02-01 00:00:00")),
    dict(id=2, call_id=1, listen_secs_corrected=20, corrected_on=ts("2020-03-01 00:00:00")),  # corrected again
    dict(id=3, call_id=2, listen_secs_corrected=30, corrected_on=ts("2020-02-01 00:00:00")),
    dict(id=4, call_id=2, listen_secs_corrected=None, corrected_on=ts("2020-02-01 00:00:00")),  # same batch: unknown after all
    dict(id=5, call_id=99, listen_secs_corrected=1, corrected_on=ts("2020-02-01 00:00:00")),  # no such call
]


def test_the_latest_correction_of_a_call_counts(spark):
    calls = table(spark, "campaign", *[call(i, "2020-01-20 10:00:00") for i in (1, 1, 2, 3)])
    view = corrections.corrected_listen_rate(calls, table(spark, "content", dict(id=100, duration_secs=60)),
                                             table(spark, "listen_correction", *CORRECTIONS))
    assert listed(view, "listen_secs_corrected") == [(20,), (20,), (50,), (None,)]


@pytest.fixture
def extract(spark, tmp_path):
    folder = str(tmp_path / "src")
    fixtures.write_sources(spark, folder)
    months = ("2020-01-20 10:00:00", "2020-02-20 10:00:00", "2020-03-20 10:00:00")
    table(spark, "campaign", *[call(i + 1, when) for i, when in enumerate(months)]).write.mode("overwrite").parquet(
        f"{folder}/campaign.parquet")
    table(spark, "listen_correction", *CORRECTIONS).write.parquet(f"{folder}/listen_correction.parquet")
    return folder


def test_changed_months_and_corrected_tables(spark, extract, tmp_path):
    ctx = JobContext.open(spark, extract, str(tmp_path / "wh"))
    for _ in range(2):
        assert listed(corrected_listening_refresh(ctx)) == [
            (1, 37, 100, 50, 20, "3-High", "1-Low"), (1, 38, 100, 50, None, "3-High", "3-High")]
    assert listed(ctx.warehouse.read("hmlmonth"), "deploymonth_abs", "listen_secs_capped") == [(37, 20), (38, None), (39, 50)]


def test_a_ready_made_view_takes_the_place_of_the_derived_one(spark, extract, tmp_path):
    ready = spark.createDataFrame([(1, 7, 100, ts("2020-03-20 10:00:00"), 7, 100)],
                                  "user_id long, program_id long, content_id long, deploy_datetime timestamp_ntz, "
                                  "listen_secs_corrected int, duration_secs int")
    ready.write.parquet(str(tmp_path / "ready"))
    spark.conf.set(LISTEN_RATE_CONF, str(tmp_path / "ready"))
    try:
        ctx = JobContext.open(spark, extract, str(tmp_path / "wh"))
        changed = corrected_listening_refresh(ctx)
        assert listed(changed, "deploymonth_abs", "old_listen_secs_capped", "listen_secs_capped") == [
            (37, 50, None), (38, 50, None), (39, 50, 7)]
        assert listed(ctx.listening_fact(), "listen_secs_capped") == [(7,)]
    finally:
        spark.conf.unset(LISTEN_RATE_CONF)


def test_every_planned_row_and_call_is_in_one_place(spark, tmp_path):
    folder = str(tmp_path / "src")
    slots = [dict(id=1, program_id=7, sequence_index=1), dict(id=2, program_id=7, sequence_index=2),
             dict(id=11, program_id=7, sequence_index=1),  # lesson 1 recorded again
             dict(id=3, program_id=7, sequence_index=3), dict(id=4, program_id=7, sequence_index=None)]
    plan = [(1, 1, "2020-01-01"), (2, 1, "2020-01-05"), (3, 2, "2020-01-02"), (4, 3, "2020-01-03"), (5, 3, None),
            (6, 4, "2020-01-03"), (7, None, "2020-01-03"), (8, 999, "2020-01-03")]
    plan = [dict(id=i, user_id=1, program_id=7, programseq_id=s, planned_date=day and d(day)) for i, s, day in plan]
    plan += [dict(id=9, user_id=2, program_id=7, programseq_id=1, planned_date=d("2020-02-01")),
             dict(id=10, user_id=2, program_id=7, programseq_id=2, planned_date=None),
             dict(id=11, user_id=2, program_id=7, programseq_id=3, planned_date=d("2020-01-31"))]
    calls = [call(1, "2020-01-01 10:00:00", "missed"), call(2, "2020-01-06 10:00:00", programseq_id=11),
             call(3, "2020-01-02 10:00:00", "busy", programseq_id=2),
             call(4, "2020-01-03 10:00:00", "queued", programseq_id=3),  # never left the queue
             call(5, "2020-01-31 23:00:00", user_id=3), call(6, "2020-01-04 10:00:00", programseq_id=None),
             call(7, "2020-01-04 10:00:00", programseq_id=4)]
    calls += [dict(calls[0]), dict(calls[1], status="queued", updated_on=ts("2019-12-31 00:00:00"))]  # a copy, an old version
    for name, rows in (("programseq", slots), ("planned_call", plan), ("campaign", calls)):
        table(spark, name, *rows).write.parquet(f"{folder}/{name}.parquet")
    ctx = JobContext.open(spark, folder, str(tmp_path / "wh"))
    assert listed(schedule_reconciliation(ctx)) == [
        (1, 7, 1, d("2020-01-05"), 2, "completed"), (1, 7, 2, d("2020-01-02"), 1, "not_completed"),
        (1, 7, 3, d("2020-01-03"), 0, "never_dialled"), (2, 7, 1, d("2020-02-01"), 0, "not_due"),
        (2, 7, 2, None, 0, "never_dialled"), (2, 7, 3, d("2020-01-31"), 0, "never_dialled")]
    assert listed(ctx.warehouse.read("planned_call_quarantine"), "id") == [(6,), (7,), (8,)]
    assert listed(ctx.warehouse.read("unplanned_call"), "id") == [(5,), (6,), (7,)]
    assert ctx.warehouse.read("unplanned_call").columns == ctx.sources.campaign.columns


@pytest.mark.parametrize("hot_rows", [2_000_000, 2])
def test_a_number_that_returns_starts_a_new_period(spark, hot_rows):
    changes = [(1, "a", "2020-01-01"), (2, "a", "2020-01-05"), (3, "b", "2020-02-01"), (4, "a", "2020-03-01"),
               (5, None, "2020-03-01"), (6, None, "2020-04-01")]
    experience = table(spark, "experience", *[dict(id=i, user_id=1, program_id=7, phone=p, created_on=ts(f"{day} 00:00:00"))
                                              for i, p, day in changes])
    calls = table(spark, "campaign", *[call(i, when, status) for i, (when, status) in enumerate([
        ("2019-12-31 23:59:59", "completed"), ("2020-01-01 00:00:00", "completed"), ("2020-01-31 23:59:59", "busy"),
        ("2020-02-01 00:00:00", "completed"), ("2020-02-02 00:00:00", "completed"), ("2020-03-01 00:00:00", "missed"),
        ("2021-01-01 00:00:00", "completed")])])
    found = phones.phone_history(phones.phone_periods(experience), calls, hot_rows)
    assert listed(found, "experience_id", "phone", F.date_format("valid_to", "MM-dd"), "calls", "completed_calls") == [
        (1, "a", "02-01", 2, 1), (3, "b", "03-01", 2, 2), (4, "a", "03-01", 0, 0), (5, None, None, 2, 1)]


def test_late_records_move_a_month_after_it_closed(spark):
    enrolled = spark.createDataFrame([(u, 7, d("2020-01-01"), ts("2020-01-01 00:00:00"), 1, 9) for u in (1, 2)],
                                     "user_id long, program_id long, prog_start date, created_on timestamp_ntz, "
                                     "channel_id long, maxseq int")
    calls = [call(1, "2020-01-20 10:00:00", listen_secs=20), call(1, "2020-01-20 10:00:00", updated="2020-02-01 00:00:00"),
             call(2, "2020-01-31 10:00:00", updated="2020-01-31 23:59:59", content_id=101),
             call(3, "2020-01-31 10:00:00", updated="2020-02-01 00:00:00", user_id=2),
             call(4, "2020-02-03 10:00:00", updated="2020-03-09 00:00:00", user_id=2)]
    content = table(spark, "content", dict(id=100, duration_secs=100), dict(id=101, duration_secs=100))
    drift = closing.month_close_drift(table(spark, "campaign", *calls), content, enrolled)
    assert listed(drift) == [(37, 1, 2, 70, 150, 200, 300, 0.35, 0.5), (38, 0, 1, None, 50, None, 100, None, 0.5)]
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 3  # calls, episodes and enrolments once each
