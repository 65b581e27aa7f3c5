"""Reports over the engagement and lesson facts.

Distinct-user counts are computed in two steps -- first one row per
(report key, user), then a count of those rows -- which keeps sums and
distinct counts in one plan without expanding every row per aggregate, and
lets the first step combine a heavy user's rows map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearken.functions.calendar import elapsed_months, month_index
from hearken.functions.tiers import capped_seconds, safe_ratio
from hearken.operators.joins import bounded_broadcast, salted_join
from hearken.operators.lessons import COMPLETED
from hearken.operators.merge import latest_versions
from hearken.operators.sqlparts import (
    ENGAGEMENT_CTES,
    LESSON_CTES,
    LOOKUP_CTES,
    e_sql,
    m_sql,
    ratio_sql,
)

SLICE_COLUMNS = ("listen_secs_capped", "duration_secs", "consume_frac", "users")


def engagement_by(fact: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Seconds sent and heard, listening share and listeners per ``dims``.

    ``fact`` is the listening fact (one row per user, program, month and
    episode); NULL keys are their own groups.
    """
    per_user = (fact.groupBy(*dims, "user_id")
                .agg(F.sum("listen_secs_capped").alias("l"), F.sum("duration_sec").alias("d")))
    out = (per_user.groupBy(*dims)
           .agg(F.sum("l").cast("bigint").alias("listen_secs_capped"),
                F.sum("d").cast("bigint").alias("duration_secs"),
                F.count(F.lit(1)).alias("users")))
    return out.select(*dims, "listen_secs_capped", "duration_secs",
                      safe_ratio("listen_secs_capped", "duration_secs").alias("consume_frac"),
                      "users")


def engagement_by_partner(fact: DataFrame, users: DataFrame) -> DataFrame:
    """``engagement_by`` per partner organisation and calendar month."""
    partners = users.select(F.col("id").alias("user_id"), "partner_id")
    return engagement_by(fact.join(partners, "user_id"), ["partner_id", "deploymonth_abs"])


def _share_cells(fact: DataFrame, users: DataFrame, keys: Sequence[str], cut: float) -> DataFrame:
    per_user = (fact.join(users, "user_id").groupBy(*keys, "user_id")
                .agg(safe_ratio(F.sum("listen_secs_capped"), F.sum("duration_sec"))
                     .alias("share")))
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("share") > F.lit(float(cut)), True)).alias("high_users"))


def cohort_high_share(fact: DataFrame, users: DataFrame, year: int = 2020, month: int = 3,
                      cut: float = 0.5) -> DataFrame:
    """Percentage of one sign-up year's users who heard more than ``cut`` of the
    seconds sent in program month ``month`` (one row; NULL percentage if none)."""
    signed = (users.where(F.year("created_on") == year)
              .select(F.col("id").alias("user_id")))
    cells = _share_cells(fact.where(F.col("ab_months_in") == month), signed, [], cut)
    return cells.select(F.col("users"), F.col("high_users"),
                        F.when(F.col("users") > 0, F.lit(100.0) * F.col("high_users")
                               / F.col("users")).alias("high_pct"))


def cohort_high_share_curve(fact: DataFrame, users: DataFrame,
                            months: Sequence[int] = (1, 2, 3, 4, 5, 6),
                            cut: float = 0.5) -> DataFrame:
    """``cohort_high_share`` for every sign-up year and program month 1 to 6."""
    signed = (users.where(F.col("created_on").isNotNull())
              .select(F.col("id").alias("user_id"),
                      F.year("created_on").cast("int").alias("signup_year")))
    cells = _share_cells(fact.where(F.col("ab_months_in").isin(*months)), signed,
                         ["signup_year", "ab_months_in"], cut)
    return cells.select("signup_year", "ab_months_in", "users", "high_users",
                        (F.lit(100.0) * F.col("high_users") / F.col("users")).alias("high_pct"))


def _scheduled_calls(all_calls: DataFrame, month: int) -> DataFrame:
    e = elapsed_months("prog_start", "deploy_datetime")
    return (all_calls.where((F.col("status") != "queued") & (e >= 0) & (e < month))
            .select("user_id", "program_id",
                    (F.col("status") == COMPLETED).cast("int").alias("done")))


def _completion_ratio(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    return calls.groupBy(*keys).agg((F.sum("done") / F.count(F.lit(1))).alias("ratio"))


def scheduled_completion(all_calls: DataFrame, month: int = 3, cut: float = 0.5) -> DataFrame:
    """Users who completed more than ``cut`` of their scheduled (non-queued)
    calls in the first ``month`` program months, across programs."""
    ratios = _completion_ratio(_scheduled_calls(all_calls, month), ["user_id"])
    return ratios.agg(F.count(F.lit(1)).alias("users"),
                      F.count(F.when(F.col("ratio") > cut, True)).alias("users_over_half"))


def scheduled_completion_by_program(all_calls: DataFrame, month: int = 3,
                                    cut: float = 0.5) -> DataFrame:
    """``scheduled_completion`` with the ratio taken per user and program."""
    ratios = _completion_ratio(_scheduled_calls(all_calls, month), ["user_id", "program_id"])
    out = ratios.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("ratio") > cut, True)).alias("users_over_half"))
    return out.withColumn("share_over_half",
                          F.col("users_over_half").cast("double") / F.col("users"))


def tier_users_by_channel(tiers: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct users per channel, calendar month and tier ('NA' included)."""
    ch = channels.select(F.col("id").alias("user_id"), "channel_id")
    return (tiers.join(ch, "user_id").groupBy("channel_id", "deploymonth_abs", "hml")
            .agg(F.count_distinct("user_id").alias("user_count")))


def signup_cohort_tiers(tiers: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users per sign-up month, months since sign-up and tier."""
    signed = users.select(F.col("id").alias("user_id"),
                          month_index("created_on").alias("signup_month_abs"))
    return (tiers.join(signed, "user_id")
            .groupBy("signup_month_abs", "usr_months_in", "hml")
            .agg(F.count_distinct("user_id").alias("user_count")))


def pace_tier_counts(pace: DataFrame) -> DataFrame:
    """Enrolments and distinct users per checkpoint month and pace tier."""
    per_user = pace.groupBy("ab_months_in", "hml", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("ab_months_in", "hml").agg(
        F.sum("n").cast("bigint").alias("enrolments"), F.count(F.lit(1)).alias("users"))


def program_completion(starts: DataFrame, completed: DataFrame) -> DataFrame:
    """Per program: enrolled users, users who completed its last lesson, and share."""
    enrolled = starts.groupBy("program_id").agg(F.count(F.lit(1)).alias("enrolled_users"))
    finished = (completed.where(F.col("sequence_index") == F.col("maxseq"))
                .select("program_id", "user_id").distinct()
                .groupBy("program_id").agg(F.count(F.lit(1)).alias("finished_users")))
    out = enrolled.join(finished, "program_id", "left").fillna(0, ["finished_users"])
    return out.select("program_id", "enrolled_users", "finished_users",
                      (F.col("finished_users").cast("double") / F.col("enrolled_users"))
                      .alias("finish_share"))


def lesson_funnel(completed: DataFrame) -> DataFrame:
    """Distinct users and completions per program lesson."""
    per_user = (completed.where(F.col("sequence_index").isNotNull())
                .groupBy("program_id", "sequence_index", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("program_id", "sequence_index").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("completions"))


def monthly_active_listeners(campaign: DataFrame) -> DataFrame:
    """Distinct users with a completed call, and completed calls, per month."""
    per_user = (campaign.where((F.col("status") == COMPLETED)
                               & F.col("deploy_datetime").isNotNull())
                .groupBy(month_index("deploy_datetime").alias("deploymonth_abs"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("deploymonth_abs").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("bigint").alias("completed_calls"))


def call_status_mix(all_calls: DataFrame) -> DataFrame:
    """Calls per calendar month and status exactly as stored."""
    return (all_calls.groupBy(month_index("deploy_datetime").alias("deploymonth_abs"), "status")
            .agg(F.count(F.lit(1)).alias("n_calls")))


def partner_enrolment_counts(users: DataFrame, starts: DataFrame) -> DataFrame:
    """Users signed up, users enrolled and enrolments per ``users.partner_id``."""
    per_user = starts.groupBy("user_id").agg(F.count(F.lit(1)).alias("pairs"))
    people = users.select(F.col("id").alias("user_id"), "partner_id")
    joined = people.join(per_user, "user_id", "left")
    return joined.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("pairs").alias("enrolled_users"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("enrolments"))


def signups_by_channel_month(users: DataFrame, channels: DataFrame) -> DataFrame:
    """Sign-ups per acquisition channel and calendar month of sign-up."""
    ch = channels.select("id", "channel_id")
    return (users.select("id", "created_on").join(ch, "id")
            .groupBy("channel_id", month_index("created_on").alias("signup_month_abs"))
            .agg(F.count(F.lit(1)).alias("signups")))


def tier_transitions(tiers: DataFrame) -> DataFrame:
    """Moves between consecutive listening months' tiers, per (from, to) pair."""
    w = Window.partitionBy("user_id").orderBy("deploymonth_abs")
    pairs = (tiers.where(F.col("deploymonth_abs").isNotNull())
             .select("user_id", F.lag("hml").over(w).alias("from_hml"),
                     F.col("hml").alias("to_hml"))
             .where(F.col("from_hml").isNotNull()))
    per_user = pairs.groupBy("from_hml", "to_hml", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_hml", "to_hml").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("users"))


def cumulative_listen_share(monthly: DataFrame) -> DataFrame:
    """Each user's running seconds heard and sent, and their ratio, by month."""
    w = (Window.partitionBy("user_id").orderBy("deploymonth_abs")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = (monthly.where(F.col("deploymonth_abs").isNotNull())
           .select("user_id", "deploymonth_abs",
                   F.sum("listen_secs_capped").over(w).cast("bigint").alias("cum_listen_secs"),
                   F.sum("duration_secs").over(w).cast("bigint").alias("cum_duration_secs")))
    return out.withColumn("cum_frac", safe_ratio("cum_listen_secs", "cum_duration_secs"))


def top_episodes_by_completions(campaign: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` episodes with the most completed calls; ties to the lower id."""
    counts = (campaign.where((F.col("status") == COMPLETED) & F.col("content_id").isNotNull())
              .groupBy("content_id").agg(F.count(F.lit(1)).alias("completed_calls")))
    top = counts.orderBy(F.col("completed_calls").desc(), F.col("content_id").asc()).limit(n)
    # numbered after the distributed top-k, so the unpartitioned window sees n rows
    w = Window.orderBy(F.col("completed_calls").desc(), F.col("content_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "content_id",
                      "completed_calls")


def answer_rate_by_hour(campaign: DataFrame) -> DataFrame:
    """Share of dialled calls that were completed, by program and hour of dialling.

    Only current call versions count (the latest ``updated_on`` per call id),
    so a call queued and later completed counts once, as completed; queued
    calls that were never dialled further are left out.  Helps choose when
    to call.
    """
    calls = latest_versions(campaign.select("id", "updated_on", "program_id", "status",
                                            "attempted_timestamp"))
    dialled = calls.where((F.col("status") != "queued") & F.col("attempted_timestamp").isNotNull())
    out = (dialled.groupBy("program_id", F.hour("attempted_timestamp").alias("hour"))
           .agg(F.count(F.lit(1)).alias("calls"),
                F.count(F.when(F.col("status") == COMPLETED, True)).alias("completed")))
    return out.withColumn("answer_rate", F.col("completed").cast("double") / F.col("calls"))


def episode_completion_rate(listen_rate: DataFrame) -> DataFrame:
    """Per episode: completed calls, those heard to the end, and their share.

    A call is heard to the end when ``listen_secs`` reaches the episode's
    length; episodes with no known length are left out.  Finds episodes that
    parents abandon part-way.
    """
    done = listen_rate.where(F.col("duration_secs").isNotNull() & (F.col("duration_secs") > 0))
    out = (done.groupBy("content_id").agg(
        F.count(F.when(F.col("listen_secs_corrected").isNotNull(), True)).alias("heard_calls"),
        F.count(F.when(F.col("listen_secs_corrected") >= F.col("duration_secs"), True))
        .alias("full_listens"),
        F.max("duration_secs").alias("duration_secs")))
    return out.withColumn("full_share", safe_ratio("full_listens", "heard_calls"))


def retry_yield(campaign: DataFrame) -> DataFrame:
    """How often the n-th send of a lesson to a user is the one completed.

    Sends of one lesson slot to one user are numbered in deploy order
    (current versions only, queued ones left out); for each send number,
    ``sends`` counts them and ``completed`` those completed.  Shows whether
    re-sending missed lessons pays off.
    """
    calls = latest_versions(campaign.select("id", "updated_on", "user_id", "programseq_id",
                                            "deploy_datetime", "status"))
    sent = calls.where((F.col("status") != "queued") & F.col("programseq_id").isNotNull()
                       & F.col("deploy_datetime").isNotNull())
    w = Window.partitionBy("user_id", "programseq_id").orderBy("deploy_datetime", "id")
    numbered = sent.withColumn("send_number", F.row_number().over(w))
    out = numbered.groupBy("send_number").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(F.when(F.col("status") == COMPLETED, True)).alias("completed"))
    return out.withColumn("completion_rate", F.col("completed").cast("double") / F.col("sends"))


def listening_by_weekday(listen_rate: DataFrame) -> DataFrame:
    """Share of sent seconds heard by program, weekday and hour of the scheduled call.

    Call-level: each completed or missed call counts with its capped listen
    and its episode length (``dayofweek``: 1 is Sunday).  Calls without a
    scheduled time are left out.
    """
    calls = listen_rate.where(F.col("deploy_datetime").isNotNull())
    out = (calls.groupBy("program_id", F.dayofweek("deploy_datetime").alias("weekday"),
                         F.hour("deploy_datetime").alias("hour"))
           .agg(F.count(F.lit(1)).alias("calls"),
                F.sum(capped_seconds("listen_secs_corrected", "duration_secs")).cast("bigint")
                .alias("listen_secs_capped"),
                F.sum("duration_secs").cast("bigint").alias("duration_secs")))
    return out.withColumn("consume_frac", safe_ratio("listen_secs_capped", "duration_secs"))


def partner_tier_mix(tiers: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users per partner organisation, calendar month and engagement tier."""
    partners = users.select(F.col("id").alias("user_id"), "partner_id")
    return (tiers.join(partners, "user_id").groupBy("partner_id", "deploymonth_abs", "hml")
            .agg(F.count_distinct("user_id").alias("user_count")))


def weekly_lesson_funnel(campaign: DataFrame, programseq: DataFrame,
                         enrolled: DataFrame) -> DataFrame:
    """Distinct users with a completed lesson in each program week, and completions.

    The same calls as the completed-call fact (completed, enrolled, known
    slot), grouped by the slot's ``week`` instead of its lesson number.
    Slots without a week are left out.
    """
    slots = bounded_broadcast(programseq.select(F.col("id").alias("programseq_id"), "week"))
    calls = (campaign.where(F.col("status") == COMPLETED)
             .select("id", "updated_on", "user_id", "program_id", "programseq_id")
             .join(slots, "programseq_id"))
    kept = salted_join(calls, enrolled.select("user_id", "program_id"),
                       ["user_id", "program_id"])
    per_user = (kept.where(F.col("week").isNotNull())
                .groupBy("program_id", "week", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("program_id", "week").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("completions"))


def user_activity_summary(campaign: DataFrame) -> DataFrame:
    """Per user with a completed call: first and last month of completed calls,
    months with one, completed calls and seconds heard on them.

    Calls without a deploy time count in the totals but not in the months.
    """
    month = month_index("deploy_datetime")
    per_month = (campaign.where(F.col("status") == COMPLETED)
                 .groupBy("user_id", month.alias("m"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("listen_secs").alias("secs")))
    return per_month.groupBy("user_id").agg(
        F.min("m").alias("first_month_abs"), F.max("m").alias("last_month_abs"),
        F.count("m").alias("active_months"),
        F.sum("n").cast("bigint").alias("completed_calls"),
        F.sum("secs").cast("bigint").alias("listen_secs"))


def _slice_sql(keys: str, source: str = "listening_fact") -> str:
    return ENGAGEMENT_CTES + f"""
SELECT {keys}, CAST(sum(listen_secs_capped) AS BIGINT) AS listen_secs_capped,
       CAST(sum(duration_sec) AS BIGINT) AS duration_secs,
       {ratio_sql('sum(listen_secs_capped)', 'sum(duration_sec)')} AS consume_frac,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM {source} GROUP BY {keys}
"""


ENGAGEMENT_BY_CHANNEL_MONTH_SQL = _slice_sql("channel_id, deploymonth_abs")
ENGAGEMENT_BY_PROGRAM_MONTH_SQL = _slice_sql("program_id, deploymonth_abs")
ENGAGEMENT_BY_CONTENT_SQL = _slice_sql("content_id")
PROGRAM_MONTH_SHARE_SQL = _slice_sql("program_id, ab_months_in")
ENGAGEMENT_BY_PARTNER_SQL = ENGAGEMENT_CTES + f"""
SELECT u.partner_id, f.deploymonth_abs,
       CAST(sum(f.listen_secs_capped) AS BIGINT) AS listen_secs_capped,
       CAST(sum(f.duration_sec) AS BIGINT) AS duration_secs,
       {ratio_sql('sum(f.listen_secs_capped)', 'sum(f.duration_sec)')} AS consume_frac,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS users
FROM listening_fact f JOIN users u ON u.id = f.user_id
GROUP BY u.partner_id, f.deploymonth_abs
"""
COHORT_HIGH_SHARE_SQL = ENGAGEMENT_CTES + f""",
per_user AS (
  SELECT f.user_id, {ratio_sql('sum(f.listen_secs_capped)', 'sum(f.duration_sec)')} AS share
  FROM listening_fact f JOIN users u ON u.id = f.user_id
  WHERE year(u.created_on) = 2020 AND f.ab_months_in = 3
  GROUP BY f.user_id
)
SELECT CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE share > 0.5) AS BIGINT) AS high_users,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE share > 0.5) / count(*)
       END AS high_pct
FROM per_user
"""
COHORT_HIGH_SHARE_CURVE_SQL = ENGAGEMENT_CTES + f""",
per_user AS (
  SELECT CAST(year(u.created_on) AS INTEGER) AS signup_year, f.ab_months_in, f.user_id,
         {ratio_sql('sum(f.listen_secs_capped)', 'sum(f.duration_sec)')} AS share
  FROM listening_fact f JOIN users u ON u.id = f.user_id
  WHERE u.created_on IS NOT NULL AND f.ab_months_in BETWEEN 1 AND 6
  GROUP BY 1, 2, 3
)
SELECT signup_year, ab_months_in, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE share > 0.5) AS BIGINT) AS high_users,
       100.0 * count(*) FILTER (WHERE share > 0.5) / count(*) AS high_pct
FROM per_user GROUP BY 1, 2
"""
_SCHEDULED = f"""
scheduled AS (
  SELECT user_id, program_id, CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS done
  FROM all_call_fact
  WHERE status <> 'queued' AND {e_sql('prog_start', 'deploy_datetime')} >= 0
    AND {e_sql('prog_start', 'deploy_datetime')} < 3
)"""
SCHEDULED_COMPLETION_SQL = LESSON_CTES + "," + _SCHEDULED + """
SELECT CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE ratio > 0.5) AS BIGINT) AS users_over_half
FROM (SELECT user_id, sum(done) / count(*) AS ratio FROM scheduled GROUP BY user_id)
"""
SCHEDULED_COMPLETION_BY_PROGRAM_SQL = LESSON_CTES + "," + _SCHEDULED + """
SELECT program_id, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE ratio > 0.5) AS BIGINT) AS users_over_half,
       CAST(count(*) FILTER (WHERE ratio > 0.5) AS DOUBLE) / count(*) AS share_over_half
FROM (SELECT user_id, program_id, sum(done) / count(*) AS ratio
      FROM scheduled GROUP BY user_id, program_id)
GROUP BY program_id
"""
TIER_USERS_BY_CHANNEL_SQL = ENGAGEMENT_CTES + """
SELECT uc.channel_id, t.deploymonth_abs, t.hml, CAST(count(DISTINCT t.user_id) AS BIGINT) AS user_count
FROM engagement_tiers t JOIN user_channels uc ON uc.id = t.user_id
GROUP BY 1, 2, 3
"""
SIGNUP_COHORT_TIERS_SQL = ENGAGEMENT_CTES + f"""
SELECT {m_sql('u.created_on')} AS signup_month_abs, t.usr_months_in, t.hml,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS user_count
FROM engagement_tiers t JOIN users u ON u.id = t.user_id
GROUP BY 1, 2, 3
"""
PACE_TIER_COUNTS_SQL = LESSON_CTES + """
SELECT ab_months_in, hml, CAST(count(*) AS BIGINT) AS enrolments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM pace_tiers GROUP BY 1, 2
"""
PROGRAM_COMPLETION_SQL = LESSON_CTES + """,
finished AS (
  SELECT program_id, count(DISTINCT user_id) AS finished_users
  FROM completed_call_fact WHERE sequence_index = maxseq GROUP BY program_id
)
SELECT s.program_id, CAST(count(DISTINCT s.user_id) AS BIGINT) AS enrolled_users,
       CAST(coalesce(max(f.finished_users), 0) AS BIGINT) AS finished_users,
       CAST(coalesce(max(f.finished_users), 0) AS DOUBLE) / count(DISTINCT s.user_id) AS finish_share
FROM program_starts s LEFT JOIN finished f ON f.program_id = s.program_id
GROUP BY s.program_id
"""
LESSON_FUNNEL_SQL = LESSON_CTES + """
SELECT program_id, sequence_index, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS completions
FROM completed_call_fact WHERE sequence_index IS NOT NULL GROUP BY 1, 2
"""
MONTHLY_ACTIVE_LISTENERS_SQL = f"""
SELECT {m_sql('deploy_datetime')} AS deploymonth_abs,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS completed_calls
FROM campaign WHERE status = 'completed' AND deploy_datetime IS NOT NULL
GROUP BY 1
"""
STATUS_COUNTS_SQL = f"""
SELECT {m_sql('deploy_datetime')} AS deploymonth_abs, status, CAST(count(*) AS BIGINT) AS n_calls
FROM campaign GROUP BY 1, 2
"""
CALL_STATUS_MIX_SQL = LESSON_CTES + f"""
SELECT {m_sql('deploy_datetime')} AS deploymonth_abs, status, CAST(count(*) AS BIGINT) AS n_calls
FROM all_call_fact GROUP BY 1, 2
"""
PARTNER_ENROLMENT_COUNTS_SQL = """
WITH pairs AS (
  SELECT user_id, count(DISTINCT program_id) AS pairs FROM experience GROUP BY user_id
)
SELECT u.partner_id, CAST(count(*) AS BIGINT) AS users,
       CAST(count(p.pairs) AS BIGINT) AS enrolled_users,
       CAST(coalesce(sum(p.pairs), 0) AS BIGINT) AS enrolments
FROM users u LEFT JOIN pairs p ON p.user_id = u.id
GROUP BY u.partner_id
"""
SIGNUPS_BY_CHANNEL_MONTH_SQL = "WITH" + """
user_channels AS (
  SELECT u.id, p.channel_id FROM users u JOIN partner p ON u.partner_id = p.id
  JOIN channel c ON p.channel_id = c.id
)""" + f"""
SELECT uc.channel_id, {m_sql('u.created_on')} AS signup_month_abs,
       CAST(count(*) AS BIGINT) AS signups
FROM users u JOIN user_channels uc ON uc.id = u.id GROUP BY 1, 2
"""
TIER_TRANSITIONS_SQL = ENGAGEMENT_CTES + """,
pairs AS (
  SELECT user_id, lag(hml) OVER (PARTITION BY user_id ORDER BY deploymonth_abs) AS from_hml,
         hml AS to_hml
  FROM engagement_tiers WHERE deploymonth_abs IS NOT NULL
)
SELECT from_hml, to_hml, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM pairs WHERE from_hml IS NOT NULL GROUP BY 1, 2
"""
CUMULATIVE_LISTEN_SHARE_SQL = ENGAGEMENT_CTES + f""",
running AS (
  SELECT user_id, deploymonth_abs,
         CAST(sum(listen_secs_capped) OVER w AS BIGINT) AS cum_listen_secs,
         CAST(sum(duration_secs) OVER w AS BIGINT) AS cum_duration_secs
  FROM monthly_listening WHERE deploymonth_abs IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY deploymonth_abs
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, {ratio_sql('cum_listen_secs', 'cum_duration_secs')} AS cum_frac FROM running
"""
TOP_EPISODES_BY_COMPLETIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY completed_calls DESC, content_id) AS INTEGER) AS place,
       content_id, completed_calls
FROM (SELECT content_id, CAST(count(*) AS BIGINT) AS completed_calls
      FROM campaign WHERE status = 'completed' AND content_id IS NOT NULL GROUP BY content_id)
ORDER BY place LIMIT 20
"""

_CURRENT_CALLS = """
current_calls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) AS rn
                 FROM campaign) WHERE rn = 1
)"""
ANSWER_RATE_BY_HOUR_SQL = "WITH" + _CURRENT_CALLS + """
SELECT program_id, CAST(hour(attempted_timestamp) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS answer_rate
FROM current_calls WHERE status <> 'queued' AND attempted_timestamp IS NOT NULL
GROUP BY 1, 2
"""
EPISODE_COMPLETION_RATE_SQL = ENGAGEMENT_CTES + f"""
SELECT content_id,
       CAST(count(listen_secs_corrected) AS BIGINT) AS heard_calls,
       CAST(count(*) FILTER (WHERE listen_secs_corrected >= duration_secs) AS BIGINT) AS full_listens,
       max(duration_secs) AS duration_secs,
       {ratio_sql("count(*) FILTER (WHERE listen_secs_corrected >= duration_secs)",
                  "count(listen_secs_corrected)")} AS full_share
FROM listen_rate WHERE duration_secs > 0
GROUP BY content_id
"""
RETRY_YIELD_SQL = "WITH" + _CURRENT_CALLS + """,
numbered AS (
  SELECT status, row_number() OVER (PARTITION BY user_id, programseq_id
                                    ORDER BY deploy_datetime, id) AS send_number
  FROM current_calls
  WHERE status <> 'queued' AND programseq_id IS NOT NULL AND deploy_datetime IS NOT NULL
)
SELECT CAST(send_number AS INTEGER) AS send_number, CAST(count(*) AS BIGINT) AS sends,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS completion_rate
FROM numbered GROUP BY 1
"""
LISTENING_BY_WEEKDAY_SQL = ENGAGEMENT_CTES + f"""
SELECT program_id, CAST(dayofweek(deploy_datetime) + 1 AS INTEGER) AS weekday,
       CAST(hour(deploy_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(CASE WHEN listen_secs_corrected > duration_secs THEN duration_secs
                     ELSE listen_secs_corrected END) AS BIGINT) AS listen_secs_capped,
       CAST(sum(duration_secs) AS BIGINT) AS duration_secs,
       {ratio_sql("sum(CASE WHEN listen_secs_corrected > duration_secs THEN duration_secs "
                  "ELSE listen_secs_corrected END)", "sum(duration_secs)")} AS consume_frac
FROM listen_rate WHERE deploy_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""
PARTNER_TIER_MIX_SQL = ENGAGEMENT_CTES + """
SELECT u.partner_id, t.deploymonth_abs, t.hml,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS user_count
FROM engagement_tiers t JOIN users u ON u.id = t.user_id
GROUP BY 1, 2, 3
"""
WEEKLY_LESSON_FUNNEL_SQL = "WITH" + LOOKUP_CTES + """,
kept AS (
  SELECT ca.user_id, ca.program_id, sq.week
  FROM campaign ca
  JOIN programseq sq ON sq.id = ca.programseq_id
  JOIN users u ON u.id = ca.user_id
  JOIN program_starts ps ON ps.user_id = ca.user_id AND ps.program_id = ca.program_id
  JOIN user_channels uc ON uc.id = ca.user_id
  JOIN program_lengths pl ON pl.program_id = ca.program_id
  WHERE ca.status = 'completed'
)
SELECT program_id, week, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS completions
FROM kept WHERE week IS NOT NULL GROUP BY 1, 2
"""
USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, min({m_sql('deploy_datetime')}) AS first_month_abs,
       max({m_sql('deploy_datetime')}) AS last_month_abs,
       CAST(count(DISTINCT {m_sql('deploy_datetime')}) AS BIGINT) AS active_months,
       CAST(count(*) AS BIGINT) AS completed_calls,
       CAST(sum(listen_secs) AS BIGINT) AS listen_secs
FROM campaign WHERE status = 'completed' GROUP BY user_id
"""
