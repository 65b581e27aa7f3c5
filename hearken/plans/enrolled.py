"""Calls matched with enrolments, whichever of the two arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.functions.calendar import elapsed_months
from hearken.operators.dimensions import program_starts
from hearken.plans.context import ENROLLED_CALLS, PROGRAM_STARTS, WAITING_CALLS
from hearken.plans.merges import ChangeLog
from hearken.sources.catalog import SOURCE_SCHEMAS
from hearken.sources.warehouse import Warehouse

PAIR = ["user_id", "program_id"]


def earliest_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*PAIR).agg(F.min("prog_start").alias("prog_start"))


def furthest_states(states: DataFrame) -> DataFrame:
    """One row per call: of its latest version, an enrolled row before a waiting one, then the earliest start."""
    rest = [c for c in states.columns if c not in ("id", "updated_on", "enrolled")]
    return (states.groupBy("id")
            .agg(F.max(F.struct("updated_on", "enrolled", (-F.unix_date("prog_start")).alias("earliness"), *rest))
                 .alias("state"))
            .select("id", "state.*").select(*states.columns))


class EnrolledCalls:
    """Calls with the start of their enrolment, and calls that still wait for one.

    What is known of each call is a change log: a call enters it as waiting or enrolled, and
    again when its enrolment arrives or turns out to have begun earlier.  A micro-batch appends
    only such rows; calls that wait are found by a scan that moves just those it matches.

    The starts of a micro-batch are stored last.  One that is repeated after a failure thus
    finds the same calls again, and rows appended twice change nothing.
    """

    CALL_COLUMNS = ("id", *PAIR, "deploy_datetime", "status", "updated_on")
    ENROLMENT_COLUMNS = (*PAIR, "start_date")

    def __init__(self, warehouse: Warehouse):
        calls = SOURCE_SCHEMAS["campaign"]
        start = T.StructField("prog_start", T.DateType())
        self.warehouse = warehouse
        self.starts = ChangeLog(warehouse, PROGRAM_STARTS, T.StructType([*(calls[c] for c in PAIR), start]),
                                earliest_starts)
        self.states = ChangeLog(warehouse, "call_enrolment", T.StructType(
            [*(calls[c] for c in self.CALL_COLUMNS), T.StructField("enrolled", T.BooleanType()), start]), furthest_states)

    def merge(self, calls: DataFrame, enrolments: DataFrame) -> None:
        """Take in new rows of the call log and of the enrolments, either of which may be empty."""
        known = self.starts.stored()
        if not calls.isEmpty():
            starts = earliest_starts(known.join(calls.select(*PAIR), PAIR, "left_semi"))
            self.states.merge(calls.join(starts.withColumn("found", F.lit(True)), PAIR, "left")
                              .withColumn("enrolled", F.col("found").isNotNull()))
        if not enrolments.isEmpty():
            new = program_starts(enrolments)
            before = earliest_starts(known.join(new, PAIR, "left_semi")).select(
                *PAIR, F.col("prog_start").alias("before"), F.lit(True).alias("found"))
            news = new.join(before, PAIR, "left").where(
                "found is null or prog_start < before or before is null and prog_start is not null"
            ).select(*PAIR, "prog_start")
            released = self.states.stored().drop("enrolled", "prog_start").join(news, PAIR)
            self.states.merge(released.withColumn("enrolled", F.lit(True)))
            self.starts.merge(news)
        self.states.compact()
        self.starts.compact()

    def publish(self) -> None:
        """Write the tables of enrolled and of waiting calls."""
        states = self.states.read()
        self.warehouse.publish(
            states.where("enrolled").select("id", *PAIR, "deploy_datetime", "status", "prog_start",
                                            elapsed_months("prog_start", "deploy_datetime").alias("ab_months_in")),
            ENROLLED_CALLS)
        self.warehouse.publish(states.where("not enrolled").select(*self.CALL_COLUMNS), WAITING_CALLS)

    def enrolled(self) -> DataFrame:
        return self.warehouse.read(ENROLLED_CALLS)

    def waiting(self) -> DataFrame:
        return self.warehouse.read(WAITING_CALLS)


ENROLLED_CALLS_SQL = """
WITH latest AS (
    SELECT * FROM campaign
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
starts AS (
    SELECT user_id, program_id, min(start_date) AS prog_start FROM experience GROUP BY user_id, program_id)
SELECT id, user_id, program_id, deploy_datetime, status, prog_start,
       CAST(12 * (year(deploy_datetime) - year(prog_start)) + month(deploy_datetime) - month(prog_start)
            - CASE WHEN day(deploy_datetime) < day(prog_start) THEN 1 ELSE 0 END AS INTEGER) AS ab_months_in
FROM latest JOIN starts USING (user_id, program_id)
"""
