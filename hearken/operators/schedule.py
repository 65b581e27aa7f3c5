"""The lesson plan against the call log: what became of each planned lesson, and which calls
nobody planned.

A lesson is a user, a program and a lesson number.  Re-recorded lessons have several slots but
one number, so a lesson planned under one slot and called under another still matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.operators.joins import bounded_broadcast
from hearken.operators.merge import latest_versions

LESSON = ["user_id", "program_id", "sequence_index"]


def dialled_calls(campaign: DataFrame) -> DataFrame:
    """The current version of every call that has left the queue."""
    return latest_versions(campaign).where(~F.col("status").eqNullSafe("queued"))


def with_lesson(rows: DataFrame, programseq: DataFrame) -> DataFrame:
    """Rows with the lesson number of their slot, NULL if slot or number is unknown."""
    slots = bounded_broadcast(programseq.select(F.col("id").alias("programseq_id"), "sequence_index"))
    return rows.join(slots, "programseq_id", "left").select(*rows.columns, "sequence_index")


def reconciled_lessons(plan: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per planned lesson: its latest due date, its calls and its outcome.

    Plan and calls meet in one aggregation, combined before the shuffle, so a user with very
    many calls is no heavier than others.  A lesson due after the last day of the log is
    'not_due' unless it was called before.
    """
    planned = plan.select(*LESSON, "planned_date", F.lit(True).alias("planned"), F.lit(None).cast("string").alias("status"))
    called = calls.select(*LESSON, F.lit(None).cast("date").alias("planned_date"), F.lit(False).alias("planned"), "status")
    lessons = (planned.unionByName(called).where(F.col("sequence_index").isNotNull()).groupBy(*LESSON)
               .agg(F.max("planned_date").alias("due_date"), F.count_if(~F.col("planned")).alias("attempts"),
                    F.count_if(F.col("status") == "completed").alias("completed"), F.max("planned").alias("planned"))
               .where("planned"))
    last_day = F.broadcast(calls.agg(F.max("attempted_timestamp").cast("date").alias("last_day")))  # one row
    outcome = (F.when(F.col("completed") > 0, "completed").when(F.col("attempts") > 0, "not_completed")
               .when(F.col("due_date") > F.col("last_day"), "not_due").otherwise("never_dialled"))
    return lessons.join(last_day).select(*LESSON, "due_date", "attempts", outcome.alias("outcome"))


def unplanned_calls(plan: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls whose lesson is unknown or not in the plan, without their lesson number.

    The lesson is part of the key, which spreads the calls of a heavy user.
    """
    lessons = plan.where(F.col("sequence_index").isNotNull()).select(*LESSON).distinct()
    return calls.join(lessons, LESSON, "left_anti").select(*[c for c in calls.columns if c != "sequence_index"])


SCHEDULE_RECONCILIATION_SQL = """
WITH current AS (
  SELECT * FROM campaign QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
), calls AS (
  SELECT c.user_id, c.program_id, s.sequence_index, c.status, c.attempted_timestamp
  FROM current c LEFT JOIN programseq s ON s.id = c.programseq_id WHERE c.status IS DISTINCT FROM 'queued'
), lessons AS (
  SELECT p.user_id, p.program_id, s.sequence_index, max(p.planned_date) AS due_date
  FROM planned_call p JOIN programseq s ON s.id = p.programseq_id
  WHERE s.sequence_index IS NOT NULL GROUP BY ALL
), called AS (
  SELECT user_id, program_id, sequence_index, count(*) AS attempts, bool_or(status = 'completed') AS completed
  FROM calls GROUP BY ALL
)
SELECT l.user_id, l.program_id, l.sequence_index, l.due_date, CAST(coalesce(attempts, 0) AS BIGINT) AS attempts,
       CASE WHEN completed THEN 'completed' WHEN attempts > 0 THEN 'not_completed'
            WHEN due_date > (SELECT CAST(max(attempted_timestamp) AS DATE) FROM calls) THEN 'not_due'
            ELSE 'never_dialled' END AS outcome
FROM lessons l LEFT JOIN called c ON c.user_id = l.user_id AND c.program_id = l.program_id
                                  AND c.sequence_index = l.sequence_index
"""
