"""Approximate reports stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from hearken.operators import approx as ap
from hearken.operators import listening as lg
from hearken.operators import reports as rp
from hearken.plans import refresh
from hearken.plans.context import JobContext


@pytest.fixture(scope="module")
def ctx(spark, mid_dir, tmp_path_factory):
    return JobContext.open(spark, mid_dir, str(tmp_path_factory.mktemp("wh")))


@pytest.fixture(scope="module")
def tiers(ctx):
    return lg.engagement_tiers(lg.monthly_listening(ctx.listening_fact())).cache()


def within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact


def test_tier_count_estimates(tiers):
    exact = {(r[0], r[1]): r[2] for r in lg.tier_counts(tiers).collect()}
    est = {(r[0], r[1]): r[2] for r in ap.approx_tier_counts(tiers).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k]) for k in exact)


def test_active_listener_estimates(ctx):
    calls = ctx.sources.campaign
    exact = {r[0]: (r[1], r[2]) for r in rp.monthly_active_listeners(calls).collect()}
    est = {r[0]: (r[1], r[2]) for r in ap.approx_active_listeners(calls).collect()}
    assert set(est) == set(exact)
    for m, (users, calls_n) in exact.items():
        assert within(est[m][0], users) and est[m][1] == calls_n


def test_content_reach_estimates(ctx):
    lr = ctx.listen_rate()
    exact = {r[0]: (r[1], r[2]) for r in lr.groupBy("content_id").agg(
        F.count_distinct("user_id"), F.count(F.lit(1))).collect()}
    est = {r[0]: (r[1], r[2]) for r in ap.approx_content_reach(lr).collect()}
    assert set(est) == set(exact)
    assert all(within(est[c][0], u) and est[c][1] == n for c, (u, n) in exact.items())


def test_quantiles_meet_the_rank_condition(tiers):
    vals = {}
    for r in tiers.where(F.col("consume_frac").isNotNull() & F.col("deploymonth_abs").isNotNull()) \
            .select("deploymonth_abs", "consume_frac").collect():
        vals.setdefault(r[0], []).append(r[1])
    out = ap.listen_share_quantiles(tiers).collect()
    assert {r["deploymonth_abs"] for r in out} == set(vals)
    for r in out:
        xs = vals[r["deploymonth_abs"]]
        n = len(xs)
        assert r["n_values"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_lookup_refresh_reports_rows_written(ctx):
    report = {r[0]: r[1] for r in refresh.lookup_tables_refresh(ctx).collect()}
    assert report == {"userpartner_lookup": ctx.lookups.user_channels.count(),
                      "programmaxseqlookup": ctx.lookups.program_lengths.count(),
                      "program_experience": ctx.lookups.program_starts.count()}
