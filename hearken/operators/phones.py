"""A dated history of the phone number behind each enrolment, with the calls on each number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearken.operators.joins import HOT_KEY_ROWS, hot_keys

ENROLMENT = ["user_id", "program_id"]


def phone_periods(experience: DataFrame) -> DataFrame:
    """One row per stretch of an enrolment with the same number; a number that returns starts anew.

    An enrolment has a row for each change of its number, so its rows are few.
    """
    in_order = Window.partitionBy(*ENROLMENT).orderBy("created_on", "id")
    same = F.col("phone").eqNullSafe(F.lag("phone").over(in_order)) & (F.row_number().over(in_order) > 1)
    firsts = experience.withColumn("same", same).where(~F.col("same"))
    return firsts.select(F.col("id").alias("experience_id"), *ENROLMENT, "phone", F.col("created_on").alias("valid_from"),
                         F.lead("created_on").over(in_order).alias("valid_to"))


def calls_per_period(periods: DataFrame, calls: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Calls placed and completed in each period that has any.

    Periods and calls are sorted together by time, and every call belongs to the last period
    begun before it: no call is compared with a range.  Enrolments with very many calls are
    dealt over several parts, each with all their periods.
    """
    hot = F.broadcast(hot_keys(calls, ENROLMENT, hot_rows))  # at most one in hot_rows calls
    parts = F.coalesce("_salts", F.lit(1))
    begun = (periods.join(hot, ENROLMENT, "left")
             .select(*ENROLMENT, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("valid_from").alias("at"),
                     "experience_id", F.lit(None).cast("string").alias("status"), F.lit(0).alias("is_call")))
    placed = (calls.where(F.col("attempted_timestamp").isNotNull()).join(hot, ENROLMENT, "left")
              .select(*ENROLMENT, F.pmod(F.xxhash64("attempted_timestamp", "status"), parts).cast("int").alias("part"),
                      F.col("attempted_timestamp").alias("at"), F.lit(None).cast("long").alias("experience_id"), "status",
                      F.lit(1).alias("is_call")))
    merged = Window.partitionBy(*ENROLMENT, "part").orderBy("at", "is_call", "experience_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (begun.unionByName(placed).withColumn("period", F.last("experience_id", ignorenulls=True).over(merged))
            .where((F.col("is_call") == 1) & F.col("period").isNotNull())
            .groupBy(F.col("period").alias("experience_id"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "completed").alias("completed_calls")))


def phone_history(periods: DataFrame, calls: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every period with its calls, 0 if it has none.  Calls before an enrolment's first period count nowhere."""
    counted = calls_per_period(periods, calls, hot_rows)
    return periods.join(counted, "experience_id", "left").select(
        *periods.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("calls", "completed_calls")])


PHONE_HISTORY_SQL = """
WITH marked AS (
  SELECT *, phone IS DISTINCT FROM lag(phone) OVER w OR row_number() OVER w = 1 AS starts
  FROM experience WINDOW w AS (PARTITION BY user_id, program_id ORDER BY created_on, id)
), periods AS (
  SELECT id AS experience_id, user_id, program_id, phone, created_on AS valid_from,
         lead(created_on) OVER (PARTITION BY user_id, program_id ORDER BY created_on, id) AS valid_to
  FROM marked WHERE starts
), calls AS (
  SELECT * FROM (SELECT * FROM campaign QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
  WHERE status IS DISTINCT FROM 'queued'
)
SELECT p.experience_id, p.user_id, p.program_id, p.phone, p.valid_from, p.valid_to,
       CAST(count(c.id) AS BIGINT) AS calls, CAST(count(c.id) FILTER (c.status = 'completed') AS BIGINT) AS completed_calls
FROM periods p LEFT JOIN calls c ON c.user_id = p.user_id AND c.program_id = p.program_id
  AND c.attempted_timestamp >= p.valid_from AND (p.valid_to IS NULL OR c.attempted_timestamp < p.valid_to)
GROUP BY ALL
"""
