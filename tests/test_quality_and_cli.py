"""Call-log validation keeps every row; the command line lists and runs jobs."""

import contextlib
import io

from pyspark.sql import functions as F

from hearken.__main__ import available, main
from hearken.operators import quality as qa
from hearken.plans.context import CLEAN_CALLS, QUARANTINED_CALLS, JobContext
from hearken.sources.catalog import read_source


def test_clean_and_quarantined_rows_make_the_input(spark, data_root, tmp_path):
    from hearken.plans import jobs
    from hearken.sources.warehouse import WAREHOUSE_CONF

    import os

    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        folder = f"{data_root}/sf0.001"
    calls = read_source(spark, folder, "campaign")
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    try:
        report = jobs.call_log_validation(spark, folder)
        ctx = JobContext.open(spark, folder)
        clean = ctx.warehouse.read(CLEAN_CALLS)
        held = ctx.warehouse.read(QUARANTINED_CALLS)
        assert report.count() == held.count() > 0
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    together = clean.unionByName(held.drop("reason"))
    assert together.exceptAll(calls).count() == 0 and calls.exceptAll(together).count() == 0


def test_first_broken_rule_wins(spark):
    # made-up call rows, one per rule and one breaking two rules
    rows = [(1, None, "completed", 10), (2, "2020-01-01 10:00:00", "Completed", 10),
            (3, "2020-01-01 10:00:00", "missed", -1), (4, None, "bogus", -1),
            (5, "2020-01-01 10:00:00", "missed", None)]
    df = spark.createDataFrame(rows, "id bigint, t string, status string, listen_secs int") \
        .select("id", F.col("t").cast("timestamp_ntz").alias("deploy_datetime"), "status",
                "listen_secs")
    got = {r["id"]: r["reason"] for r in qa.validate_calls(df).collect()}
    assert got == {1: "no_deploy_time", 2: "bad_status", 3: "negative_listen",
                   4: "no_deploy_time", 5: None}


def test_cli_lists_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    listed = [line.split()[0] for line in buf.getvalue().splitlines()]
    assert listed == sorted(available())
    assert "engagement_warehouse_refresh" in listed and "streaming_call_count" in listed


def test_cli_runs_a_job(spark, small_dir, tmp_path):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["call_count", "--sources", small_dir, "--warehouse", str(tmp_path), "--rows", "0"])
    assert buf.getvalue().strip().splitlines()[-1] == "1"


def test_dropped_call_audit_gives_each_first_reason(spark):
    from hearken.operators import dimensions as dims
    from tests import fixtures

    src = fixtures.sources(spark)
    # made-up calls, one per reason; user 1 is also enrolled in program 9, which has no slots
    extra_exp = spark.createDataFrame([(1, 9, fixtures.d("2020-01-01"))],
                                      "user_id bigint, program_id bigint, start_date date")
    starts = dims.program_starts(src["experience"].select("user_id", "program_id", "start_date")
                                 .unionByName(extra_exp))
    when = fixtures.ts("2020-02-01 10:00:00")
    rows = [(1, 1, 7), (2, 99, 7), (3, 4, 7), (4, 3, 8), (5, 1, 9), (6, 1, 7), (7, 1, 7)]
    calls = spark.createDataFrame(
        [(i, u, p, None if i == 1 else 100, when, "completed", 10) for i, u, p in rows],
        "id bigint, user_id bigint, program_id bigint, content_id bigint, "
        "deploy_datetime timestamp_ntz, status string, listen_secs int")
    got = {r["reason"]: r["n_calls"] for r in qa.dropped_call_audit(
        calls, src["content"], src["users"], src["partner"], src["channel"], starts,
        dims.program_lengths(src["programseq"])).collect()}
    assert got == {"no_content": 1, "no_user": 1, "no_channel": 1, "no_enrolment": 1,
                   "no_program": 1, "kept": 2}
