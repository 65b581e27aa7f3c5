"""Data-quality operators over the raw call log.

* ``validate_calls`` splits the log into clean rows and quarantined rows,
  each with the first rule it breaks.
* ``dropped_call_audit`` accounts for every completed or missed call: kept by
  the engagement fact, or dropped by one of its inner joins, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.functions.tiers import ENGAGEMENT_LABELS
from hearken.operators.joins import bounded_broadcast
from hearken.operators.listening import LISTENED_STATUSES, engagement_tiers
from hearken.operators.sqlparts import ENGAGEMENT_CTES, LOOKUP_CTES

# Call statuses the dialler writes, exactly as stored.
CALL_STATUSES = ("completed", "missed", "failed", "busy", "no-answer", "rejected", "queued")



def validation_rules():
    """Rules in the order they are checked: (reason, condition of a broken rule)."""
    return (
        ("no_deploy_time", F.col("deploy_datetime").isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin(*CALL_STATUSES), F.lit(False))),
        ("negative_listen", F.coalesce(F.col("listen_secs") < 0, F.lit(False))),
    )


AUDIT_REASONS = ("no_content", "no_user", "no_channel", "no_enrolment", "no_program", "kept")


def first_broken_rule(rules=None):
    """Column holding the first broken rule's reason, NULL when a row passes."""
    expr = None
    for reason, broken in rules or validation_rules():
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def validate_calls(campaign: DataFrame) -> DataFrame:
    """Every call row with a ``reason`` column: NULL for clean rows."""
    return campaign.withColumn("reason", first_broken_rule())


def quarantined(checked: DataFrame) -> DataFrame:
    """Whole rows that break a rule, with the first broken rule as ``reason``."""
    return checked.where(F.col("reason").isNotNull())


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """What a reviewer needs to find each quarantined row, and why it was held."""
    return quarantine.select("id", "updated_on", "status", "reason")


def clean(checked: DataFrame) -> DataFrame:
    """Rows that pass every rule, unchanged."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def dropped_call_audit(campaign: DataFrame, content: DataFrame, users: DataFrame,
                       partner: DataFrame, channel: DataFrame, starts: DataFrame,
                       lengths: DataFrame) -> DataFrame:
    """Completed or missed calls per outcome of the engagement fact's joins.

    Calls are counted per (user, program, known episode) before the joins, so
    the joins see one row per combination instead of one per call.  Whether
    a user has a channel is worked out in the same pass over users, with the
    partner and channel lookups broadcast.
    """
    episodes = bounded_broadcast(content.select(F.col("id").alias("content_id"))
                                 .withColumn("has_content", F.lit(True)))
    calls = (campaign.where(F.col("status").isin(*LISTENED_STATUSES))
             .select("user_id", "program_id", "content_id")
             .join(episodes, "content_id", "left")
             .groupBy("user_id", "program_id",
                      F.coalesce("has_content", F.lit(False)).alias("has_content"))
             .agg(F.count(F.lit(1)).alias("n")))
    partners = bounded_broadcast(partner.select(F.col("id").alias("partner_id"), "channel_id")
                                 .where(F.col("channel_id").isNotNull()))
    channels = bounded_broadcast(channel.select(F.col("id").alias("channel_id"))
                                 .withColumn("has_channel", F.lit(True)))
    people = (users.select(F.col("id").alias("user_id"), "partner_id",
                           F.lit(True).alias("has_user"))
              .join(partners, "partner_id", "left")
              .join(channels, "channel_id", "left")
              .select("user_id", "has_user", "has_channel"))
    enrolled = starts.select("user_id", "program_id", F.lit(True).alias("has_enrolment"))
    programs = bounded_broadcast(lengths.select("program_id", F.lit(True).alias("has_program")))
    flagged = (calls.join(people, "user_id", "left")
               .join(enrolled, ["user_id", "program_id"], "left")
               .join(programs, "program_id", "left"))
    reason = (F.when(~F.col("has_content"), "no_content")
              .when(F.col("has_user").isNull(), "no_user")
              .when(F.col("has_channel").isNull(), "no_channel")
              .when(F.col("has_enrolment").isNull(), "no_enrolment")
              .when(F.col("has_program").isNull(), "no_program")
              .otherwise("kept"))
    return (flagged.groupBy(reason.alias("reason"))
            .agg(F.sum("n").cast("bigint").alias("n_calls")))


UNKNOWN = "Unknown"


def unknown_share_audit(monthly: DataFrame) -> DataFrame:
    """Per calendar month, users in the High tier by their share, and those there for want of a known one."""
    tiers = engagement_tiers(monthly, unknown=UNKNOWN).where(F.col("hml").isin(ENGAGEMENT_LABELS[-1], UNKNOWN))
    unknown, silent = F.col("hml") == UNKNOWN, F.col("listen_secs_capped").isNull()
    return tiers.groupBy("deploymonth_abs").agg(
        F.count_if(~unknown).alias("high_users"), F.count_if(unknown).alias("unknown_users"),
        F.count_if(unknown & silent).alias("no_listening"), F.count_if(unknown & ~silent).alias("no_duration"))


UNKNOWN_SHARE_AUDIT_SQL = ENGAGEMENT_CTES + """
SELECT deploymonth_abs, CAST(count(consume_frac) AS BIGINT) AS high_users,
       CAST(count(*) FILTER (consume_frac IS NULL) AS BIGINT) AS unknown_users,
       CAST(count(*) FILTER (listen_secs_capped IS NULL) AS BIGINT) AS no_listening,
       CAST(count(*) FILTER (listen_secs_capped IS NOT NULL AND consume_frac IS NULL) AS BIGINT) AS no_duration
FROM engagement_tiers WHERE hml = '3-High' GROUP BY 1
"""
CALL_LOG_VALIDATION_SQL = """
SELECT id, updated_on, status,
       CASE WHEN deploy_datetime IS NULL THEN 'no_deploy_time'
            WHEN status IS NULL OR status NOT IN ('completed', 'missed', 'failed', 'busy',
                 'no-answer', 'rejected', 'queued') THEN 'bad_status'
            WHEN listen_secs < 0 THEN 'negative_listen' END AS reason
FROM campaign
WHERE deploy_datetime IS NULL
   OR status IS NULL OR status NOT IN ('completed', 'missed', 'failed', 'busy', 'no-answer',
                                       'rejected', 'queued')
   OR listen_secs < 0
"""
DROPPED_CALL_AUDIT_SQL = "WITH" + LOOKUP_CTES + """
SELECT CASE WHEN co.id IS NULL THEN 'no_content'
            WHEN u.id IS NULL THEN 'no_user'
            WHEN uc.id IS NULL THEN 'no_channel'
            WHEN ps.user_id IS NULL THEN 'no_enrolment'
            WHEN pl.program_id IS NULL THEN 'no_program'
            ELSE 'kept' END AS reason,
       CAST(count(*) AS BIGINT) AS n_calls
FROM campaign ca
LEFT JOIN content co ON co.id = ca.content_id
LEFT JOIN users u ON u.id = ca.user_id
LEFT JOIN user_channels uc ON uc.id = ca.user_id
LEFT JOIN program_starts ps ON ps.user_id = ca.user_id AND ps.program_id = ca.program_id
LEFT JOIN program_lengths pl ON pl.program_id = ca.program_id
WHERE ca.status IN ('completed', 'missed')
GROUP BY 1
"""
CAMPAIGN_CURRENT_VERSIONS_SQL = """
SELECT id, experience_id, user_id, program_id, programseq_id, content_id, deploy_datetime,
       attempted_timestamp, call_start_time, call_end_time, status, listen_secs, updated_on
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) AS rn FROM campaign)
WHERE rn = 1
"""
