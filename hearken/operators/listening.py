"""The engagement chain: what share of the seconds sent did each user hear?

``listen_rate_view -> listening_fact -> monthly_listening -> engagement_tiers
-> tier_counts``.

The fact keeps one row per (user, program, calendar month, episode): repeat
sends of an episode within a month count once, at the best capped listen,
and count again in another month.  Monthly totals then sum across programs
and episodes, and each user-month gets a High/Medium/Low tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearken.functions.calendar import elapsed_months_from_day, month_index
from hearken.functions.tiers import (
    ENGAGEMENT_CUTS,
    NOT_APPLICABLE,
    capped_seconds,
    engagement_tier,
    safe_ratio,
    tenure_bucket,
)
from hearken.operators.joins import bounded_broadcast
from hearken.operators.sqlparts import ENGAGEMENT_CTES

LISTENED_STATUSES = ("completed", "missed")
CHART_AFTER_MONTH = 36  # month index of December 2019: the chart starts in January 2020

LISTEN_RATE_COLUMNS = ("user_id", "program_id", "content_id", "deploy_datetime",
                       "listen_secs_corrected", "duration_secs")
LISTENING_FACT_COLUMNS = ("user_id", "usr_months_in", "progstartmonth_abs", "deploymonth_abs",
                          "ab_months_in", "program_id", "prog_start", "listen_secs_capped",
                          "duration_sec", "content_id", "channel_id", "maxseq")
MONTHLY_LISTENING_COLUMNS = ("user_id", "deploymonth_abs", "ab_months_in", "usr_months_in",
                             "progstartmonth_abs", "duration_secs", "listen_secs_capped",
                             "maxseq")
ENGAGEMENT_TIER_COLUMNS = ("user_id", "usr_months_in", "deploymonth_abs", "listen_secs_capped",
                           "duration_secs", "consume_frac", "hml")
TIER_COUNT_COLUMNS = ("months_up_to", "hml", "user_count")


def listen_rate_view(campaign: DataFrame, content: DataFrame) -> DataFrame:
    """Completed and missed calls with the length of the episode sent.

    Status must match exactly (other case or blanks do not), and calls whose
    episode is NULL or unknown drop.  ``listen_secs`` passes through
    unchanged as ``listen_secs_corrected``.  One row per call row, copies
    included.
    """
    episodes = bounded_broadcast(content.select(F.col("id").alias("content_id"),
                                                "duration_secs"))
    calls = campaign.where(F.col("status").isin(*LISTENED_STATUSES)
                           & F.col("content_id").isNotNull())
    return (calls.join(episodes, "content_id")
            .select("user_id", "program_id", "content_id", "deploy_datetime",
                    F.col("listen_secs").alias("listen_secs_corrected"), "duration_secs"))


def episode_months(listen_rate: DataFrame, *also: Column) -> DataFrame:
    """Collapse calls to one row per (user, program, calendar month, episode).

    Keeps what the fact needs from the calls: the best capped listen, the
    episode length and the latest call day of the month.  Running this before
    the join to the enrolments shrinks the join input by the repeat factor,
    and the partial aggregation runs map-side, so a heavy user's calls are
    combined before they are shuffled.  ``also`` are further aggregates to keep.
    """
    return (listen_rate
            .groupBy("user_id", "program_id",
                     month_index("deploy_datetime").alias("deploymonth_abs"), "content_id")
            .agg(F.max(capped_seconds("listen_secs_corrected", "duration_secs"))
                 .cast("int").alias("listen_secs_capped"),
                 F.max("duration_secs").cast("int").alias("duration_sec"),
                 F.max(F.dayofmonth("deploy_datetime")).alias("last_day"), *also))


def fact_from_episode_months(grain: DataFrame, enrolled: DataFrame, *also: str) -> DataFrame:
    """Join collapsed episode-months to the enrolment dimension.

    The largest tenure over a month of calls is reached on its latest call
    day, so tenures computed from ``last_day`` equal the maximum over calls.
    Every other enrolment attribute is constant within a group.  ``also`` names
    further columns of ``grain`` to keep.
    """
    return (grain.join(enrolled, ["user_id", "program_id"])
            .select("user_id",
                    elapsed_months_from_day("created_on", "deploymonth_abs", "last_day")
                    .alias("usr_months_in"),
                    month_index("prog_start").alias("progstartmonth_abs"),
                    "deploymonth_abs",
                    elapsed_months_from_day("prog_start", "deploymonth_abs", "last_day")
                    .alias("ab_months_in"),
                    "program_id", "prog_start", "listen_secs_capped", "duration_sec",
                    "content_id", "channel_id", "maxseq", *also))


def listening_fact(listen_rate: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Engagement fact: best capped listening per user, program, month and episode.

    ``enrolled`` is ``dimensions.enrolments``; calls without an enrolment,
    user, channel or program length drop.  Copies of a call change nothing.
    """
    return fact_from_episode_months(episode_months(listen_rate), enrolled)


def monthly_listening(fact: DataFrame) -> DataFrame:
    """Seconds sent and heard per user and calendar month, across programs.

    Tenures are the minimum over the month's rows, so one episode sent before
    sign-up makes the month's tenure negative.
    """
    return (fact.groupBy("user_id", "deploymonth_abs")
            .agg(F.min("ab_months_in").alias("ab_months_in"),
                 F.min("usr_months_in").alias("usr_months_in"),
                 F.max("progstartmonth_abs").alias("progstartmonth_abs"),
                 F.sum("duration_sec").cast("bigint").alias("duration_secs"),
                 F.sum("listen_secs_capped").cast("bigint").alias("listen_secs_capped"),
                 F.max("maxseq").alias("maxseq")))


def engagement_tiers(monthly: DataFrame, cuts: Sequence[float] = ENGAGEMENT_CUTS,
                     unknown: str | None = None) -> DataFrame:
    """Share of sent seconds heard per user-month, and its engagement tier.

    ``consume_frac`` is a double, NULL when either sum is NULL or nothing was
    sent.  Negative tenure is 'NA'; a NULL share is '3-High', or ``unknown`` if given.
    """
    share = safe_ratio("listen_secs_capped", "duration_secs")
    return monthly.select("user_id", "usr_months_in", "deploymonth_abs", "listen_secs_capped",
                          "duration_secs", share.alias("consume_frac"),
                          engagement_tier("usr_months_in", share, cuts, unknown).alias("hml"))


def charted_tiers(tiers: DataFrame, after_month: int = CHART_AFTER_MONTH) -> DataFrame:
    """Tier rows shown on the chart: call months after ``after_month``, real tiers."""
    return (tiers.where((F.col("deploymonth_abs") > after_month)
                        & (F.col("hml") != NOT_APPLICABLE))
            .select(tenure_bucket("usr_months_in").alias("months_up_to"), "hml", "user_id"))


def tier_counts(tiers: DataFrame, after_month: int = CHART_AFTER_MONTH) -> DataFrame:
    """Distinct users per tenure bucket and tier (the chart table, at most 16 rows).

    Buckets are disjoint; a user can count in several cells.
    """
    return (charted_tiers(tiers, after_month).groupBy("months_up_to", "hml")
            .agg(F.count_distinct("user_id").alias("user_count")))


LISTEN_RATE_VIEW_SQL = ENGAGEMENT_CTES + "SELECT * FROM listen_rate"
LISTENING_FACT_SQL = ENGAGEMENT_CTES + "SELECT * FROM listening_fact"
MONTHLY_LISTENING_SQL = ENGAGEMENT_CTES + "SELECT * FROM monthly_listening"
ENGAGEMENT_TIERS_SQL = ENGAGEMENT_CTES + "SELECT * FROM engagement_tiers"
TIER_COUNTS_SQL = ENGAGEMENT_CTES + """
SELECT CAST(CASE WHEN usr_months_in = 0 THEN 1 WHEN usr_months_in <= 2 THEN 3
                 WHEN usr_months_in <= 5 THEN 6 ELSE 12 END AS INTEGER) AS months_up_to,
       hml, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM engagement_tiers
WHERE deploymonth_abs > 36 AND hml IN ('0-Very Low', '1-Low', '2-Medium', '3-High')
GROUP BY 1, 2
"""
