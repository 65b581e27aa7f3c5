"""The lesson-pace chain: how many lessons a month does each user complete?

``completed_call_fact -> call_fact_months -> program_month_totals ->
cumulative_progress -> pace_tiers``, plus the all-status call fact and the
call counts used as connection checks.

Unlike the engagement chain, pace counts raw completed calls: copies,
retries and re-sends all count, and seconds are not capped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearken.functions.calendar import elapsed_months, month_index
from hearken.functions.tiers import PACE_CHECKPOINTS, PACE_HIGH, PACE_LOW, pace_tier
from hearken.operators.joins import HOT_KEY_ROWS, bounded_broadcast, salted_join
from hearken.operators.sqlparts import LESSON_CTES

COMPLETED = "completed"

COMPLETED_CALL_FACT_COLUMNS = ("user_id", "created_on", "deploy_datetime", "program_id",
                               "prog_start", "listen_secs", "channel_id", "sequence_index",
                               "maxseq")
CALL_FACT_MONTHS_COLUMNS = COMPLETED_CALL_FACT_COLUMNS + ("progstartmonth_abs",
                                                          "deploymonth_abs", "ab_months_in")
PROGRAM_MONTH_TOTALS_COLUMNS = ("user_id", "program_id", "deploymonth_abs", "ab_months_in",
                                "progstartmonth_abs", "totalsec", "maxseq", "nlessons")
CUMULATIVE_PROGRESS_COLUMNS = PROGRAM_MONTH_TOTALS_COLUMNS + ("cumsec", "cumlesson")
PACE_TIER_COLUMNS = ("user_id", "program_id", "ab_months_in", "deploymonth_abs", "cumlesson",
                     "cumsec", "hml")
ALL_CALL_FACT_COLUMNS = ("user_id", "created_on", "deploy_datetime", "status", "program_id",
                         "prog_start", "listen_secs", "channel_id", "maxseq")


ENROLMENT_KEY = ["user_id", "program_id"]


def completed_call_fact(campaign: DataFrame, programseq: DataFrame, enrolled: DataFrame,
                        hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per completed call with an enrolment and a known lesson slot.

    ``enrolled`` is ``dimensions.enrolments``.  The program comes from the
    call; the slot only supplies its lesson number.  No deduplication and no
    cap.  Calls are not aggregated, so enrolments with more than ``hot_rows``
    calls are spread over many tasks (``salted_join``).
    """
    slots = bounded_broadcast(programseq.select(F.col("id").alias("programseq_id"),
                                                "sequence_index"))
    calls = (campaign.where(F.col("status") == COMPLETED)
             .select("id", "updated_on", "user_id", "program_id", "programseq_id",
                     "deploy_datetime", "listen_secs")
             .join(slots, "programseq_id"))
    return (salted_join(calls, enrolled, ENROLMENT_KEY, hot_rows)
            .select(*COMPLETED_CALL_FACT_COLUMNS))


def call_fact_months(fact: DataFrame) -> DataFrame:
    """Adds the month index of program start and of the call, and months between."""
    return fact.withColumns({
        "progstartmonth_abs": month_index("prog_start"),
        "deploymonth_abs": month_index("deploy_datetime"),
        "ab_months_in": elapsed_months("prog_start", "deploy_datetime"),
    })


def program_month_totals(fact_months: DataFrame) -> DataFrame:
    """Raw seconds and lessons per user, program and elapsed program month.

    Elapsed month 0 and negative months are kept; NULL is its own group.
    """
    return (fact_months.groupBy("user_id", "program_id", "ab_months_in")
            .agg(F.min("deploymonth_abs").alias("deploymonth_abs"),
                 F.max("progstartmonth_abs").alias("progstartmonth_abs"),
                 F.sum("listen_secs").cast("bigint").alias("totalsec"),
                 F.max("maxseq").alias("maxseq"),
                 F.count(F.lit(1)).alias("nlessons"))
            .select(*PROGRAM_MONTH_TOTALS_COLUMNS))


def cumulative_progress(totals: DataFrame) -> DataFrame:
    """Running seconds and lessons per user and program, in calendar-month order.

    The frame is a RANGE up to the current calendar month, so two elapsed
    months that start in one calendar month both get the pair's total.  Both
    sums share one window, hence one shuffle and one sort.
    """
    w = (Window.partitionBy("user_id", "program_id").orderBy(F.col("deploymonth_abs").asc())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.withColumns({
        "cumsec": F.sum("totalsec").over(w).cast("bigint"),
        "cumlesson": F.sum("nlessons").over(w).cast("bigint"),
    })


def pace_tiers(progress: DataFrame, checkpoints: Sequence[int] = PACE_CHECKPOINTS,
               low: float = PACE_LOW, high: float = PACE_HIGH) -> DataFrame:
    """Lesson-pace tier at the checkpoint months (1, 3 and 6 by default).

    The pace divides every lesson so far, months 0 and below included, by the
    elapsed month.  A user with no completed call in a checkpoint month has
    no row for it.
    """
    return (progress.where(F.col("ab_months_in").isin(*checkpoints))
            .select("user_id", "program_id", "ab_months_in", "deploymonth_abs", "cumlesson",
                    "cumsec", pace_tier("cumlesson", "ab_months_in", low, high).alias("hml")))


def all_call_fact(campaign: DataFrame, enrolled: DataFrame,
                  hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every call row of any status with an enrolment; no lesson-slot join."""
    calls = campaign.select("id", "updated_on", "user_id", "program_id", "deploy_datetime",
                            "status", "listen_secs")
    return salted_join(calls, enrolled, ENROLMENT_KEY, hot_rows).select(*ALL_CALL_FACT_COLUMNS)


def call_count(campaign: DataFrame) -> DataFrame:
    """Total number of call rows, copies and versions included; 0 when empty."""
    return campaign.agg(F.count(F.lit(1)).alias("n_calls"))


def completed_calls_per_user(campaign: DataFrame) -> DataFrame:
    """Completed calls with a non-NULL id, per user."""
    return (campaign.where(F.col("status") == COMPLETED).groupBy("user_id")
            .agg(F.count("id").alias("completed_calls")))


def lowest_users(per_user: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the lowest user_id (a distributed top-k)."""
    return per_user.orderBy("user_id").limit(n)


COMPLETED_CALL_FACT_SQL = LESSON_CTES + "SELECT * FROM completed_call_fact"
CALL_FACT_MONTHS_SQL = LESSON_CTES + "SELECT * FROM call_fact_months"
PROGRAM_MONTH_TOTALS_SQL = LESSON_CTES + "SELECT * FROM program_month_totals"
CUMULATIVE_PROGRESS_SQL = LESSON_CTES + "SELECT * FROM cumulative_progress"
PACE_TIERS_SQL = LESSON_CTES + "SELECT * FROM pace_tiers"
ALL_CALL_FACT_SQL = LESSON_CTES + "SELECT * FROM all_call_fact"
CALL_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_calls FROM campaign"
COMPLETED_CALLS_PER_USER_SQL = """
SELECT user_id, CAST(count(id) AS BIGINT) AS completed_calls
FROM campaign WHERE status = 'completed' GROUP BY user_id
"""
COMPLETED_CALLS_SAMPLE_SQL = COMPLETED_CALLS_PER_USER_SQL + "ORDER BY user_id LIMIT 10"
