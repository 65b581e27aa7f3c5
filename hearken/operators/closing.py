"""How far a month's engagement moved after the month closed, as late call records arrived.

When a call happened and when its record became known are kept apart: one pass over the call
log gives both the final figures and those that were known at the month's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearken.functions.tiers import capped_seconds, safe_ratio
from hearken.operators.joins import bounded_broadcast
from hearken.operators.listening import LISTENED_STATUSES, episode_months, fact_from_episode_months
from hearken.operators.sqlparts import ENGAGEMENT_CTES, ratio_sql


def known_at_closing() -> Column:
    """Whether a call's row was written before the first instant of the month after the call's."""
    return F.coalesce(F.expr("updated_on < CAST(add_months(trunc(deploy_datetime, 'MM'), 1) AS TIMESTAMP_NTZ)"), F.lit(False))


def month_close_drift(campaign: DataFrame, content: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Listeners, seconds and share per calendar month, at closing and finally.

    Both are figures of the engagement fact, whose seconds are maxima over calls: those at
    closing are maxima over the calls known by then.  Users are counted after their months are
    summed, so no distinct count moves the calls again.
    """
    episodes = bounded_broadcast(content.select(F.col("id").alias("content_id"), "duration_secs"))
    calls = (campaign.where(F.col("status").isin(*LISTENED_STATUSES) & F.col("deploy_datetime").isNotNull())
             .join(episodes, "content_id")
             .select("user_id", "program_id", "content_id", "deploy_datetime", "duration_secs",
                     F.col("listen_secs").alias("listen_secs_corrected"), known_at_closing().alias("known")))
    early = lambda value: F.max(F.when(F.col("known"), value)).cast("int")
    grain = episode_months(calls, F.max("known").alias("known"),
                           early(capped_seconds("listen_secs_corrected", "duration_secs")).alias("closing_listen"),
                           early(F.col("duration_secs")).alias("closing_duration"))
    fact = fact_from_episode_months(grain, enrolled, "known", "closing_listen", "closing_duration")
    sums = {"closing_listen_secs_capped": "closing_listen", "listen_secs_capped": "listen_secs_capped",
            "closing_duration_secs": "closing_duration", "duration_secs": "duration_sec"}
    by_user = fact.groupBy("deploymonth_abs", "user_id").agg(
        F.max("known").alias("known"), *[F.sum(column).alias(name) for name, column in sums.items()])
    return (by_user.groupBy("deploymonth_abs")
            .agg(F.count_if("known").alias("closing_users"), F.count("user_id").alias("users"),
                 *[F.sum(name).alias(name) for name in sums])
            .withColumns({"closing_consume_frac": safe_ratio("closing_listen_secs_capped", "closing_duration_secs"),
                          "consume_frac": safe_ratio("listen_secs_capped", "duration_secs")}))


_CLOSED = "updated_on < date_trunc('month', deploy_datetime) + INTERVAL 1 MONTH"


def _figures(ctes: str) -> str:
    return f"""({ctes} SELECT deploymonth_abs, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(sum(listen_secs_capped) AS BIGINT) AS heard, CAST(sum(duration_sec) AS BIGINT) AS sent
  FROM listening_fact WHERE deploymonth_abs IS NOT NULL GROUP BY 1)"""


MONTH_CLOSE_DRIFT_SQL = f"""
SELECT f.deploymonth_abs, coalesce(c.users, 0) AS closing_users, f.users, c.heard AS closing_listen_secs_capped,
       f.heard AS listen_secs_capped, c.sent AS closing_duration_secs, f.sent AS duration_secs,
       {ratio_sql('c.heard', 'c.sent')} AS closing_consume_frac, {ratio_sql('f.heard', 'f.sent')} AS consume_frac
FROM {_figures(ENGAGEMENT_CTES)} f
LEFT JOIN {_figures(ENGAGEMENT_CTES.replace('FROM campaign', f'FROM (SELECT * FROM campaign WHERE {_CLOSED})'))} c
  USING (deploymonth_abs)
"""
