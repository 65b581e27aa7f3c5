"""Runnable jobs: each takes a session and the folder of source tables.

A job reads the sources under their declared schemas, runs the operators,
writes the tables it is responsible for to the session's warehouse, and
returns its result as a DataFrame (read back from the written table where
there is one, so collecting it does not recompute the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearken.operators import approx as ap
from hearken.operators import closing as cl
from hearken.operators import dimensions as dims
from hearken.operators import lessons as ls
from hearken.operators import models as ml
from hearken.operators import listening as lg
from hearken.operators import quality as qa
from hearken.operators import references as rf
from hearken.operators import reports as rp
from hearken.operators import silence as si
from hearken.operators.merge import latest_versions
from hearken.operators.schedule import dialled_calls
from hearken.plans import context as names
from hearken.plans import incremental as inc
from hearken.plans import merges
from hearken.plans import refresh
from hearken.plans.context import MONTH_PARTITION, JobContext
from hearken.sources.catalog import SCHEMAS


def _ctx(spark: SparkSession, source_dir: str) -> JobContext:
    return JobContext.open(spark, source_dir)


# Lookups -------------------------------------------------------------------

def user_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's acquisition channel; written as userpartner_lookup."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ctx.lookups.user_channels, names.USER_CHANNELS)


def program_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest lesson number per program; written as programmaxseqlookup."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ctx.lookups.program_lengths, names.PROGRAM_LENGTHS)


def program_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest start per user and program; written as program_experience."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ctx.lookups.program_starts, names.PROGRAM_STARTS)


def programs_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct programs each user enrolled in."""
    return dims.programs_per_user(_ctx(spark, source_dir).lookups.program_starts)


# Engagement chain ------------------------------------------------------------

def listen_rate_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed and missed calls with the episode length."""
    return _ctx(spark, source_dir).listen_rate()


def listening_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The engagement fact; written as mainfact, by calendar month."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ctx.listening_fact(), names.LISTENING_FACT, partition_by=[MONTH_PARTITION])


def monthly_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard per user and month; written as aggmonth."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(lg.monthly_listening(ctx.listening_fact()), names.MONTHLY_LISTENING,
                     partition_by=[MONTH_PARTITION])


def _tiers(ctx: JobContext) -> DataFrame:
    return lg.engagement_tiers(lg.monthly_listening(ctx.listening_fact()))


def engagement_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly listening share and tier; written as hmlmonth."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(_tiers(ctx), names.ENGAGEMENT_TIERS, partition_by=[MONTH_PARTITION])


def tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier-by-tenure chart; written as year2020hml."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(lg.tier_counts(_tiers(ctx)), names.TIER_COUNTS)


# Lesson-pace chain -----------------------------------------------------------

def _completed(ctx: JobContext) -> DataFrame:
    return ls.completed_call_fact(ctx.sources.campaign, ctx.sources.programseq, ctx.enrolled())


def completed_call_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed calls with their enrolment; written as campaignfact."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(_completed(ctx), names.COMPLETED_CALL_FACT)


def call_fact_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed calls with month indexes; written as campaignfact_added."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ls.call_fact_months(_completed(ctx)), names.CALL_FACT_MONTHS)


def _totals(ctx: JobContext) -> DataFrame:
    return ls.program_month_totals(ls.call_fact_months(_completed(ctx)))


def program_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds and lessons per elapsed program month; written as aggregatefacts."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(_totals(ctx), names.PROGRAM_MONTH_TOTALS)


def cumulative_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running seconds and lessons; written as aggregatefacts_cum."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(ls.cumulative_progress(_totals(ctx)), names.CUMULATIVE_PROGRESS)


def _pace(ctx: JobContext) -> DataFrame:
    return ls.pace_tiers(ls.cumulative_progress(_totals(ctx)))


def pace_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lesson-pace tiers at months 1, 3 and 6; written as hmlfact."""
    ctx = _ctx(spark, source_dir)
    return ctx.write(_pace(ctx), names.PACE_TIERS)


def _all_calls(ctx: JobContext) -> DataFrame:
    return ls.all_call_fact(ctx.sources.campaign, ctx.enrolled())


def all_call_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every call with its enrolment; saved as catalog table campaignFact."""
    ctx = _ctx(spark, source_dir)
    return ctx.warehouse.save_catalog_table(_all_calls(ctx), names.ALL_CALL_FACT)


def call_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in the call log; prints the count as a connection check."""
    result = ls.call_count(_ctx(spark, source_dir).sources.campaign)
    print(f"n_calls = {result.first()['n_calls']}")
    return result


def completed_calls_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed calls per user."""
    return ls.completed_calls_per_user(_ctx(spark, source_dir).sources.campaign)


def completed_calls_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connection check: ten users' completed calls to table dummy; prints the call count."""
    ctx = _ctx(spark, source_dir)
    calls = ctx.sources.campaign
    sample = ctx.write(ls.lowest_users(ls.completed_calls_per_user(calls)), names.SAMPLE_TABLE)
    print(f"campaign rows = {ls.call_count(calls).first()['n_calls']}")
    return sample


# Pipelines -------------------------------------------------------------------

def engagement_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly full rebuild of the engagement warehouse; returns the chart."""
    return refresh.engagement_warehouse_refresh(_ctx(spark, source_dir))


def corrected_listening_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement warehouse rebuilt from corrected seconds; returns the user-months that changed."""
    return refresh.corrected_listening_refresh(_ctx(spark, source_dir))


def schedule_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of each planned lesson; also writes unknown lessons and unplanned calls."""
    return refresh.schedule_reconciliation(_ctx(spark, source_dir))


def phone_history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers of each enrolment by date, with the calls placed and completed on each."""
    return refresh.phone_history_refresh(_ctx(spark, source_dir))


def month_close_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's engagement as known when the month closed, and now."""
    ctx = _ctx(spark, source_dir)
    return cl.month_close_drift(ctx.sources.campaign, ctx.sources.content, ctx.enrolled())


def engagement_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening by none, one or two of channel, partner, program, episode and month."""
    return refresh.engagement_cube(_ctx(spark, source_dir))


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unknown keys of each reference between the source tables."""
    sources = _ctx(spark, source_dir).sources
    return rf.source_key_audit({name: sources.table(name) for name in SCHEMAS})


def calls_since_last_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls of each enrolment that went uncompleted since the last completed one."""
    return si.calls_since_last_completed(dialled_calls(_ctx(spark, source_dir).sources.campaign))


def unknown_share_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-tier users of each month whose listening share is known, and unknown."""
    return qa.unknown_share_audit(lg.monthly_listening(_ctx(spark, source_dir).listening_fact()))


def lesson_pace_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the lesson-pace tables; returns the pace tiers."""
    return refresh.lesson_pace_refresh(_ctx(spark, source_dir))


def lookup_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the three lookups; returns the rows written to each."""
    return refresh.lookup_tables_refresh(_ctx(spark, source_dir))


def source_snapshot_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies the seven sources under declared schemas; returns rows read and written."""
    return refresh.source_snapshot_ingest(_ctx(spark, source_dir))


def incremental_month_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly engagement tables refreshed only for months with new calls; returns hmlmonth."""
    return inc.incremental_month_refresh(_ctx(spark, source_dir))


def call_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-call table kept up to date by merging the call log in updated_on batches."""
    return merges.call_fact_upsert(_ctx(spark, source_dir))


def program_starts_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """program_experience kept up to date by merging enrolment rows in batches."""
    return merges.program_starts_merge(_ctx(spark, source_dir))


# Data quality ----------------------------------------------------------------

def call_log_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes clean and quarantined call rows; returns the quarantined ones."""
    ctx = _ctx(spark, source_dir)
    checked = qa.validate_calls(ctx.sources.campaign)
    ctx.write(qa.clean(checked), names.CLEAN_CALLS)
    return qa.quarantine_report(ctx.write(qa.quarantined(checked), names.QUARANTINED_CALLS))


def campaign_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every call."""
    return latest_versions(_ctx(spark, source_dir).sources.campaign)


def dropped_call_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed or missed calls per outcome of the engagement fact's joins: kept or why dropped."""
    ctx = _ctx(spark, source_dir)
    s, lk = ctx.sources, ctx.lookups
    return qa.dropped_call_audit(s.campaign, s.content, s.users, s.partner, s.channel,
                                 lk.program_starts, lk.program_lengths)


# Reports ---------------------------------------------------------------------

def cohort_high_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of 2020 sign-ups who heard over half the seconds sent in program month 3."""
    ctx = _ctx(spark, source_dir)
    return rp.cohort_high_share(ctx.listening_fact(), ctx.sources.users)


def cohort_high_share_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users hearing over half the seconds sent, per sign-up year and program month 1-6."""
    ctx = _ctx(spark, source_dir)
    return rp.cohort_high_share_curve(ctx.listening_fact(), ctx.sources.users)


def scheduled_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who completed over half their scheduled calls in their first three program months."""
    return rp.scheduled_completion(_all_calls(_ctx(spark, source_dir)))


def scheduled_completion_by_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per program, users who completed over half their scheduled calls in three months."""
    return rp.scheduled_completion_by_program(_all_calls(_ctx(spark, source_dir)))


def engagement_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard, share and listeners per channel and calendar month."""
    return rp.engagement_by(_ctx(spark, source_dir).listening_fact(),
                            ["channel_id", "deploymonth_abs"])


def engagement_by_program_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard, share and listeners per program and calendar month."""
    return rp.engagement_by(_ctx(spark, source_dir).listening_fact(),
                            ["program_id", "deploymonth_abs"])


def engagement_by_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard, share and listeners per episode over all time."""
    return rp.engagement_by(_ctx(spark, source_dir).listening_fact(), ["content_id"])


def program_month_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard, share and listeners per program and month since its start."""
    return rp.engagement_by(_ctx(spark, source_dir).listening_fact(),
                            ["program_id", "ab_months_in"])


def engagement_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard, share and listeners per partner and calendar month."""
    ctx = _ctx(spark, source_dir)
    return rp.engagement_by_partner(ctx.listening_fact(), ctx.sources.users)


def tier_users_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per channel, calendar month and engagement tier."""
    ctx = _ctx(spark, source_dir)
    return rp.tier_users_by_channel(_tiers(ctx), ctx.lookups.user_channels)


def signup_cohort_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per sign-up month, months since sign-up and engagement tier."""
    ctx = _ctx(spark, source_dir)
    return rp.signup_cohort_tiers(_tiers(ctx), ctx.sources.users)


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between consecutive listening months' engagement tiers."""
    return rp.tier_transitions(_tiers(_ctx(spark, source_dir)))


def cumulative_listen_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's running share of sent seconds heard, month by month."""
    ctx = _ctx(spark, source_dir)
    return rp.cumulative_listen_share(lg.monthly_listening(ctx.listening_fact()))


def pace_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments and users per checkpoint month and lesson-pace tier."""
    return rp.pace_tier_counts(_pace(_ctx(spark, source_dir)))


def program_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per program, enrolled users and those who completed its last lesson."""
    ctx = _ctx(spark, source_dir)
    return rp.program_completion(ctx.lookups.program_starts, _completed(ctx))


def lesson_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and completions per program lesson."""
    return rp.lesson_funnel(_completed(_ctx(spark, source_dir)))


def monthly_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users with a completed call, and completed calls, per calendar month."""
    return rp.monthly_active_listeners(_ctx(spark, source_dir).sources.campaign)


def call_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls per calendar month and status exactly as stored, from the all-status fact."""
    return rp.call_status_mix(_all_calls(_ctx(spark, source_dir)))


def partner_enrolment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users signed up, users enrolled and enrolments per partner."""
    ctx = _ctx(spark, source_dir)
    return rp.partner_enrolment_counts(ctx.sources.users, ctx.lookups.program_starts)


def signups_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-ups per acquisition channel and calendar month."""
    ctx = _ctx(spark, source_dir)
    return rp.signups_by_channel_month(ctx.sources.users, ctx.lookups.user_channels)


def top_episodes_by_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty episodes with the most completed calls."""
    return rp.top_episodes_by_completions(_ctx(spark, source_dir).sources.campaign)


def answer_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of dialled calls completed, per program and hour of dialling."""
    return rp.answer_rate_by_hour(_ctx(spark, source_dir).sources.campaign)


def episode_completion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per episode, answered calls heard to the end and their share."""
    return rp.episode_completion_rate(_ctx(spark, source_dir).listen_rate())


def retry_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion rate of the first, second, ... send of a lesson to a user."""
    return rp.retry_yield(_ctx(spark, source_dir).sources.campaign)


def listening_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds sent and heard and their share per program, weekday and hour of the call."""
    return rp.listening_by_weekday(_ctx(spark, source_dir).listen_rate())


def partner_tier_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per partner, calendar month and engagement tier."""
    ctx = _ctx(spark, source_dir)
    return rp.partner_tier_mix(_tiers(ctx), ctx.sources.users)


def weekly_lesson_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and completions per program week of the lessons completed."""
    ctx = _ctx(spark, source_dir)
    return rp.weekly_lesson_funnel(ctx.sources.campaign, ctx.sources.programseq, ctx.enrolled())


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first and last month, active months, completed calls and seconds heard."""
    return rp.user_activity_summary(_ctx(spark, source_dir).sources.campaign)


# Approximate reports ---------------------------------------------------------

def approx_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier-by-tenure chart with estimated distinct users per cell (sketch)."""
    return ap.approx_tier_counts(_tiers(_ctx(spark, source_dir)))


def approx_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users with a completed call per month (sketch), with exact calls."""
    return ap.approx_active_listeners(_ctx(spark, source_dir).sources.campaign)


def approx_content_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users reached per episode (sketch), with exact sends."""
    return ap.approx_content_reach(_ctx(spark, source_dir).listen_rate())


def listen_share_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly listening shares per month."""
    return ap.listen_share_quantiles(_tiers(_ctx(spark, source_dir)))


# Models ----------------------------------------------------------------------

def pace_tier_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted month-3 lesson-pace tier of every enrolment."""
    ctx = _ctx(spark, source_dir)
    return ml.pace_tier_forecast(_totals(ctx), ctx.enrolled(), _pace(ctx)).predictions


def dropout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk that a user active in the latest month has no completed call next month."""
    ctx = _ctx(spark, source_dir)
    monthly = lg.monthly_listening(ctx.listening_fact())
    return ml.dropout_forecast(ctx.sources.campaign, monthly).predictions


def listener_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users grouped by the shape of their first six months of listening share."""
    return ml.listener_segments(_tiers(_ctx(spark, source_dir)))
