"""Plan shapes: built-in expressions only, filters at the scan, shared windows."""

import contextlib
import io

import pytest

from hearken.operators import lessons as ls
from hearken.operators import reports as rp
from hearken.plans.context import JobContext


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def ctx(spark, small_dir, tmp_path_factory):
    return JobContext.open(spark, small_dir, str(tmp_path_factory.mktemp("wh")))


def all_plans(ctx):
    s = ctx.sources
    fact = ctx.listening_fact()
    completed = ls.completed_call_fact(s.campaign, s.programseq, ctx.enrolled())
    return {
        "fact": fact,
        "pace": ls.pace_tiers(ls.cumulative_progress(ls.program_month_totals(
            ls.call_fact_months(completed)))),
        "slice": rp.engagement_by(fact, ["channel_id", "deploymonth_abs"]),
        "transitions": rp.tier_transitions(fact.select(
            "user_id", "deploymonth_abs", fact.usr_months_in.cast("string").alias("hml"))),
    }


def test_no_python_udf_or_cartesian_product(ctx):
    for name, df in all_plans(ctx).items():
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, f"{name} plans {bad}"


def test_status_filter_and_pruning_reach_the_scan(ctx):
    text = plan_text(ctx.listening_fact())
    assert "PushedFilters: [In(status, [completed,missed])" in text
    scan = [line for line in text.splitlines() if "ReadSchema: struct<user_id" in line][0]
    assert "attempted_timestamp" not in scan and "updated_on" not in scan


def test_fact_aggregates_before_the_enrolment_join(ctx):
    text = plan_text(ctx.listening_fact(), "simple")
    join_at = text.index("SortMergeJoin") if "SortMergeJoin" in text else text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:]


def test_running_totals_share_one_window(ctx):
    s = ctx.sources
    completed = ls.completed_call_fact(s.campaign, s.programseq, ctx.enrolled())
    df = ls.cumulative_progress(ls.program_month_totals(ls.call_fact_months(completed)))
    text = plan_text(df, "simple")
    assert text.count("Window [") == 1


def test_lookups_are_broadcast(ctx):
    text = plan_text(ctx.lookups.user_channels, "simple")
    assert text.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in text


def test_chart_prunes_months_of_the_stored_tiers(spark, small_dir, tmp_path):
    from hearken.operators import listening as lg
    from hearken.plans import refresh

    ctx = JobContext.open(spark, small_dir, str(tmp_path))
    tables = refresh.engagement_tables(ctx, ctx.listening_fact(ctx.write_lookups()))
    text = plan_text(lg.tier_counts(tables["hmlmonth"]))
    assert "PartitionFilters: [isnotnull(deploymonth_abs" in text
    assert "(deploymonth_abs" in text and "> 36)" in text
