"""Enrolments that have gone silent: calls not completed since the last completed one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.operators.joins import HOT_KEY_ROWS, salted_join

ENROLMENT = ["user_id", "program_id"]


def calls_since_last_completed(calls: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per enrolment, the last completed call and the number and first of the calls after it.

    ``calls`` are current versions of dialled calls.  Nothing is sorted: the last completed call
    is a maximum, and the calls meet it again in a join that deals heavy enrolments over several
    tasks.  Both aggregations combine before they shuffle.
    """
    calls = calls.select(*ENROLMENT, "attempted_timestamp", "status")
    last = calls.groupBy(*ENROLMENT).agg(
        F.max(F.when(F.col("status") == "completed", F.col("attempted_timestamp"))).alias("last_completed"))
    later = F.col("last_completed").isNull() | (F.col("attempted_timestamp") > F.col("last_completed"))
    return (salted_join(calls, last, ENROLMENT, hot_rows).groupBy(*ENROLMENT)
            .agg(F.max("last_completed").alias("last_completed"), F.count_if(later).alias("uncompleted_calls"),
                 F.min(F.when(later, F.col("attempted_timestamp"))).alias("uncompleted_since")))


CALLS_SINCE_LAST_COMPLETED_SQL = """
WITH calls AS (
  SELECT * FROM (SELECT * FROM campaign QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
  WHERE status IS DISTINCT FROM 'queued'
), marked AS (
  SELECT *, max(attempted_timestamp) FILTER (status = 'completed') OVER (PARTITION BY user_id, program_id) AS last_completed
  FROM calls
)
SELECT user_id, program_id, last_completed,
       CAST(count(*) FILTER (last_completed IS NULL OR attempted_timestamp > last_completed) AS BIGINT) AS uncompleted_calls,
       min(attempted_timestamp) FILTER (last_completed IS NULL OR attempted_timestamp > last_completed) AS uncompleted_since
FROM marked GROUP BY ALL
"""
