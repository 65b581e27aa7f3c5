"""Every job against its DuckDB statement, on the small and the odd tables."""

import math
import os

import duckdb
import pytest

from hearken.operators import closing as cl
from hearken.operators import corrections as cr
from hearken.operators import cube as cb
from hearken.operators import dimensions as dims
from hearken.operators import lessons as ls
from hearken.operators import listening as lg
from hearken.operators import phones as ph
from hearken.operators import quality as qa
from hearken.operators import references as rf
from hearken.operators import reports as rp
from hearken.operators import schedule as sc
from hearken.operators import silence as si
from hearken.plans import jobs, refresh

SOURCES = ("channel", "partner", "programseq", "content", "users", "experience", "campaign", "planned_call",
           "listen_correction")

CASES = {
    "corrected_listening_refresh": (jobs.corrected_listening_refresh, cr.CORRECTED_LISTENING_REFRESH_SQL),
    "schedule_reconciliation": (jobs.schedule_reconciliation, sc.SCHEDULE_RECONCILIATION_SQL),
    "phone_history_refresh": (jobs.phone_history_refresh, ph.PHONE_HISTORY_SQL),
    "source_key_audit": (jobs.source_key_audit, rf.SOURCE_KEY_AUDIT_SQL),
    "calls_since_last_completed": (jobs.calls_since_last_completed, si.CALLS_SINCE_LAST_COMPLETED_SQL),
    "unknown_share_audit": (jobs.unknown_share_audit, qa.UNKNOWN_SHARE_AUDIT_SQL),
    "month_close_drift": (jobs.month_close_drift, cl.MONTH_CLOSE_DRIFT_SQL),
    "user_channels": (jobs.user_channels, dims.USER_CHANNELS_SQL),
    "program_lengths": (jobs.program_lengths, dims.PROGRAM_LENGTHS_SQL),
    "program_starts": (jobs.program_starts, dims.PROGRAM_STARTS_SQL),
    "programs_per_user": (jobs.programs_per_user, dims.PROGRAMS_PER_USER_SQL),
    "listen_rate_view": (jobs.listen_rate_view, lg.LISTEN_RATE_VIEW_SQL),
    "listening_fact": (jobs.listening_fact, lg.LISTENING_FACT_SQL),
    "monthly_listening": (jobs.monthly_listening, lg.MONTHLY_LISTENING_SQL),
    "engagement_tiers": (jobs.engagement_tiers, lg.ENGAGEMENT_TIERS_SQL),
    "tier_counts": (jobs.tier_counts, lg.TIER_COUNTS_SQL),
    "engagement_warehouse_refresh": (jobs.engagement_warehouse_refresh, lg.TIER_COUNTS_SQL),
    "incremental_month_refresh": (jobs.incremental_month_refresh, lg.ENGAGEMENT_TIERS_SQL),
    "lookup_tables_refresh": (jobs.lookup_tables_refresh, refresh.LOOKUP_TABLES_REFRESH_SQL),
    "source_snapshot_ingest": (jobs.source_snapshot_ingest, refresh.SOURCE_SNAPSHOT_INGEST_SQL),
    "completed_call_fact": (jobs.completed_call_fact, ls.COMPLETED_CALL_FACT_SQL),
    "call_fact_months": (jobs.call_fact_months, ls.CALL_FACT_MONTHS_SQL),
    "program_month_totals": (jobs.program_month_totals, ls.PROGRAM_MONTH_TOTALS_SQL),
    "cumulative_progress": (jobs.cumulative_progress, ls.CUMULATIVE_PROGRESS_SQL),
    "pace_tiers": (jobs.pace_tiers, ls.PACE_TIERS_SQL),
    "lesson_pace_refresh": (jobs.lesson_pace_refresh, ls.PACE_TIERS_SQL),
    "all_call_fact": (jobs.all_call_fact, ls.ALL_CALL_FACT_SQL),
    "call_count": (jobs.call_count, ls.CALL_COUNT_SQL),
    "completed_calls_per_user": (jobs.completed_calls_per_user, ls.COMPLETED_CALLS_PER_USER_SQL),
    "completed_calls_sample_job": (jobs.completed_calls_sample_job, ls.COMPLETED_CALLS_SAMPLE_SQL),
    "call_fact_upsert": (jobs.call_fact_upsert, qa.CAMPAIGN_CURRENT_VERSIONS_SQL),
    "program_starts_merge": (jobs.program_starts_merge, dims.PROGRAM_STARTS_SQL),
    "call_log_validation": (jobs.call_log_validation, qa.CALL_LOG_VALIDATION_SQL),
    "campaign_current_versions": (jobs.campaign_current_versions,
                                  qa.CAMPAIGN_CURRENT_VERSIONS_SQL),
    "dropped_call_audit": (jobs.dropped_call_audit, qa.DROPPED_CALL_AUDIT_SQL),
    "cohort_high_share": (jobs.cohort_high_share, rp.COHORT_HIGH_SHARE_SQL),
    "cohort_high_share_curve": (jobs.cohort_high_share_curve, rp.COHORT_HIGH_SHARE_CURVE_SQL),
    "scheduled_completion": (jobs.scheduled_completion, rp.SCHEDULED_COMPLETION_SQL),
    "scheduled_completion_by_program": (jobs.scheduled_completion_by_program,
                                        rp.SCHEDULED_COMPLETION_BY_PROGRAM_SQL),
    "engagement_by_channel_month": (jobs.engagement_by_channel_month,
                                    rp.ENGAGEMENT_BY_CHANNEL_MONTH_SQL),
    "engagement_by_program_month": (jobs.engagement_by_program_month,
                                    rp.ENGAGEMENT_BY_PROGRAM_MONTH_SQL),
    "engagement_by_content": (jobs.engagement_by_content, rp.ENGAGEMENT_BY_CONTENT_SQL),
    "engagement_by_partner": (jobs.engagement_by_partner, rp.ENGAGEMENT_BY_PARTNER_SQL),
    "program_month_share": (jobs.program_month_share, rp.PROGRAM_MONTH_SHARE_SQL),
    "tier_users_by_channel": (jobs.tier_users_by_channel, rp.TIER_USERS_BY_CHANNEL_SQL),
    "signup_cohort_tiers": (jobs.signup_cohort_tiers, rp.SIGNUP_COHORT_TIERS_SQL),
    "tier_transitions": (jobs.tier_transitions, rp.TIER_TRANSITIONS_SQL),
    "cumulative_listen_share": (jobs.cumulative_listen_share, rp.CUMULATIVE_LISTEN_SHARE_SQL),
    "pace_tier_counts": (jobs.pace_tier_counts, rp.PACE_TIER_COUNTS_SQL),
    "program_completion": (jobs.program_completion, rp.PROGRAM_COMPLETION_SQL),
    "lesson_funnel": (jobs.lesson_funnel, rp.LESSON_FUNNEL_SQL),
    "monthly_active_listeners": (jobs.monthly_active_listeners, rp.MONTHLY_ACTIVE_LISTENERS_SQL),
    "call_status_mix": (jobs.call_status_mix, rp.CALL_STATUS_MIX_SQL),
    "partner_enrolment_counts": (jobs.partner_enrolment_counts, rp.PARTNER_ENROLMENT_COUNTS_SQL),
    "signups_by_channel_month": (jobs.signups_by_channel_month, rp.SIGNUPS_BY_CHANNEL_MONTH_SQL),
    "answer_rate_by_hour": (jobs.answer_rate_by_hour, rp.ANSWER_RATE_BY_HOUR_SQL),
    "episode_completion_rate": (jobs.episode_completion_rate, rp.EPISODE_COMPLETION_RATE_SQL),
    "retry_yield": (jobs.retry_yield, rp.RETRY_YIELD_SQL),
    "listening_by_weekday": (jobs.listening_by_weekday, rp.LISTENING_BY_WEEKDAY_SQL),
    "partner_tier_mix": (jobs.partner_tier_mix, rp.PARTNER_TIER_MIX_SQL),
    "weekly_lesson_funnel": (jobs.weekly_lesson_funnel, rp.WEEKLY_LESSON_FUNNEL_SQL),
    "user_activity_summary": (jobs.user_activity_summary, rp.USER_ACTIVITY_SUMMARY_SQL),
    "top_episodes_by_completions": (jobs.top_episodes_by_completions,
                                    rp.TOP_EPISODES_BY_COMPLETIONS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalised(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, folder, con, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = df.collect()
    res = con.execute(sql)
    assert df.columns == [c[0] for c in res.description]
    want = res.fetchall()
    assert normalised(got) == normalised(want)
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def test_cube_matches_duckdb_sql_with_users_estimated(spark, folder, con):
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.engagement_cube(spark, folder).collect()}
    want = {r[:6]: r[6:] for r in con.execute(cb.ENGAGEMENT_SLICES_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert normalised(v[:3] for v in got.values()) == normalised(v[:3] for v in want.values())
    errors = sorted(abs(got[k][3] - want[k][3]) / want[k][3] for k in want)
    assert errors[-1] < 0.15 and errors[int(0.99 * len(errors))] < 0.05
