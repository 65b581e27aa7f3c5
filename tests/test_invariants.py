"""Grains are unique and results do not depend on how the data is partitioned."""

import pytest
from pyspark.sql import functions as F

from hearken.operators import lessons as ls
from hearken.operators import listening as lg
from hearken.plans.context import JobContext


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def ctx(spark, small_dir, tmp_path_factory):
    return JobContext.open(spark, small_dir, str(tmp_path_factory.mktemp("wh")))


def chains(ctx):
    s = ctx.sources
    fact = ctx.listening_fact()
    monthly = lg.monthly_listening(fact)
    completed = ls.completed_call_fact(s.campaign, s.programseq, ctx.enrolled())
    totals = ls.program_month_totals(ls.call_fact_months(completed))
    return {
        "fact": (fact, ["user_id", "program_id", "deploymonth_abs", "content_id"]),
        "monthly": (monthly, ["user_id", "deploymonth_abs"]),
        "tiers": (lg.engagement_tiers(monthly), ["user_id", "deploymonth_abs"]),
        "chart": (lg.tier_counts(lg.engagement_tiers(monthly)), ["months_up_to", "hml"]),
        "totals": (totals, ["user_id", "program_id", "ab_months_in"]),
        "progress": (ls.cumulative_progress(totals), ["user_id", "program_id", "ab_months_in"]),
    }


def test_grains_are_unique(ctx):
    for name, (df, key) in chains(ctx).items():
        assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0, name


def test_last_running_total_is_the_group_total(ctx):
    _, key = chains(ctx)["progress"]
    progress = chains(ctx)["progress"][0]
    totals = progress.groupBy("user_id", "program_id").agg(
        F.sum("nlessons").alias("all"), F.max("cumlesson").alias("last"))
    assert totals.where(F.col("all") != F.col("last")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, ctx):
    before = {n: rows(df) for n, (df, _) in chains(ctx).items()}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = {n: rows(df) for n, (df, _) in chains(ctx).items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_chart_has_at_most_sixteen_cells(ctx):
    assert chains(ctx)["chart"][0].count() <= 16
