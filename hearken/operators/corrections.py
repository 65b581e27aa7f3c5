"""Engagement from the phone provider's corrected listening seconds.

The provider restates the seconds heard of some calls, now and then twice.  The latest
correction of a call is laid over the call log, and the tables built from both are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.operators.joins import bounded_broadcast
from hearken.operators.listening import LISTEN_RATE_COLUMNS, LISTENED_STATUSES, listen_rate_view
from hearken.operators.sqlparts import ENGAGEMENT_CTES


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """``call_id`` and its latest corrected seconds, NULL if these are unknown; the highest id wins a tie."""
    latest = F.max(F.struct("corrected_on", "id", "listen_secs_corrected"))
    return (corrections.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(latest.alias("latest"))
            .select("call_id", F.col("latest.listen_secs_corrected").alias("restated"), F.lit(True).alias("is_restated")))


def corrected_listen_rate(campaign: DataFrame, content: DataFrame, corrections: DataFrame) -> DataFrame:
    """``listen_rate_view`` with corrected seconds where a call has any, even if they are NULL.

    Corrections are few beside the calls.  They are broadcast while they are under the usual
    limit; beyond it both sides are shuffled on the call id, which no call shares.
    """
    restated = bounded_broadcast(latest_corrections(corrections))
    calls = (campaign.where(F.col("status").isin(*LISTENED_STATUSES))
             .join(restated, F.col("id") == F.col("call_id"), "left")
             .withColumn("listen_secs", F.when(F.col("is_restated"), F.col("restated")).otherwise(F.col("listen_secs"))))
    return listen_rate_view(calls, content).select(*LISTEN_RATE_COLUMNS)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """User-months whose seconds heard differ between two ``engagement_tiers`` tables.

    NULL differs from any number, and a month that only one table has differs if it has seconds there.
    """
    old = before.select(F.col("user_id").alias("old_user"), F.col("deploymonth_abs").alias("old_month"),
                        F.col("listen_secs_capped").alias("old_listen_secs_capped"), F.col("hml").alias("old_hml"))
    same = F.col("old_user").eqNullSafe(F.col("user_id")) & F.col("old_month").eqNullSafe(F.col("deploymonth_abs"))
    return (old.join(after, same, "full")
            .where(~F.col("old_listen_secs_capped").eqNullSafe(F.col("listen_secs_capped")))
            .select(F.coalesce("user_id", "old_user").alias("user_id"),
                    F.coalesce("deploymonth_abs", "old_month").alias("deploymonth_abs"),
                    "duration_secs", "old_listen_secs_capped", "listen_secs_capped", "old_hml", "hml"))


_CORRECTED_CAMPAIGN = """(
  SELECT c.* REPLACE (CASE WHEN k.call_id IS NULL THEN c.listen_secs ELSE k.listen_secs_corrected END AS listen_secs)
  FROM campaign c LEFT JOIN (
    SELECT * FROM listen_correction
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY corrected_on DESC, id DESC) = 1
  ) k ON k.call_id = c.id)"""
CORRECTED_LISTENING_REFRESH_SQL = f"""
SELECT n.user_id, n.deploymonth_abs, n.duration_secs, o.listen_secs_capped AS old_listen_secs_capped,
       n.listen_secs_capped, o.hml AS old_hml, n.hml
FROM ({ENGAGEMENT_CTES} SELECT * FROM engagement_tiers) o
JOIN ({ENGAGEMENT_CTES.replace('FROM campaign', 'FROM ' + _CORRECTED_CAMPAIGN)} SELECT * FROM engagement_tiers) n
  ON o.user_id = n.user_id AND o.deploymonth_abs IS NOT DISTINCT FROM n.deploymonth_abs
WHERE o.listen_secs_capped IS DISTINCT FROM n.listen_secs_capped
"""
