"""Full rebuilds of the warehouse.

Each step writes its table in full and the next step reads what was written,
so a step can be retried alone, lineage stays short, and a rerun after a
failed or stopped run ends with the same rows.  No step writes a table that
its own plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearken.operators import corrections as cr
from hearken.operators import cube as cb
from hearken.operators import lessons as ls
from hearken.operators import listening as lg
from hearken.operators import phones as ph
from hearken.operators import schedule as sc
from hearken.plans import context as names
from hearken.plans.context import MONTH_PARTITION, JobContext, Lookups
from hearken.operators.sqlparts import LOOKUP_CTES
from hearken.sources.catalog import SOURCE_TABLES


def engagement_tables(ctx: JobContext, fact: DataFrame) -> dict[str, DataFrame]:
    """Writes mainfact and, from it, aggmonth, hmlmonth and year2020hml."""
    fact = ctx.write(fact, names.LISTENING_FACT, partition_by=[MONTH_PARTITION])
    monthly = ctx.write(lg.monthly_listening(fact), names.MONTHLY_LISTENING,
                        partition_by=[MONTH_PARTITION])
    tiers = ctx.write(lg.engagement_tiers(monthly), names.ENGAGEMENT_TIERS,
                      partition_by=[MONTH_PARTITION])
    chart = ctx.write(lg.tier_counts(tiers), names.TIER_COUNTS)
    return {"mainfact": fact, "aggmonth": monthly, "hmlmonth": tiers, "year2020hml": chart}


def engagement_warehouse_refresh(ctx: JobContext) -> DataFrame:
    """Weekly full rebuild: lookups, engagement fact, monthly totals, tiers, chart."""
    ctx.sources.validate()
    return engagement_tables(ctx, ctx.listening_fact(ctx.write_lookups()))["year2020hml"]


def corrected_listening_refresh(ctx: JobContext) -> DataFrame:
    """Rebuilds the engagement tables from corrected seconds; returns the user-months that changed.

    A ready-made ``listen_rate`` view takes the place of the one derived from the corrections.
    """
    src = ctx.sources
    src.validate()
    enrolled = ctx.enrolled(ctx.write_lookups())
    view = ctx.listen_rate() if ctx.ready_rates is not None else cr.corrected_listen_rate(
        src.campaign, src.content, src.listen_correction)
    corrected = engagement_tables(ctx, lg.listening_fact(view, enrolled))["hmlmonth"]
    logged = lg.listening_fact(lg.listen_rate_view(src.campaign, src.content), enrolled)
    return cr.changed_months(lg.engagement_tiers(lg.monthly_listening(logged)), corrected)


def lesson_tables(ctx: JobContext, lookups: Lookups) -> dict[str, DataFrame]:
    src = ctx.sources
    enrolled = ctx.enrolled(lookups)
    fact = ctx.write(ls.completed_call_fact(src.campaign, src.programseq, enrolled),
                     names.COMPLETED_CALL_FACT)
    months = ctx.write(ls.call_fact_months(fact), names.CALL_FACT_MONTHS)
    totals = ctx.write(ls.program_month_totals(months), names.PROGRAM_MONTH_TOTALS)
    progress = ctx.write(ls.cumulative_progress(totals), names.CUMULATIVE_PROGRESS)
    pace = ctx.write(ls.pace_tiers(progress), names.PACE_TIERS)
    return {"campaignfact": fact, "campaignfact_added": months, "aggregatefacts": totals,
            "aggregatefacts_cum": progress, "hmlfact": pace}


def lesson_pace_refresh(ctx: JobContext) -> DataFrame:
    """Full rebuild of the lesson-pace warehouse; returns the pace tiers."""
    ctx.sources.validate()
    return lesson_tables(ctx, ctx.write_lookups())["hmlfact"]


def lookup_tables_refresh(ctx: JobContext) -> DataFrame:
    """Writes the three lookups and reports the rows written to each."""
    lk = ctx.write_lookups()
    counts = [(names.USER_CHANNELS, lk.user_channels.count()),
              (names.PROGRAM_LENGTHS, lk.program_lengths.count()),
              (names.PROGRAM_STARTS, lk.program_starts.count())]
    return ctx.spark.createDataFrame(counts, "table_name string, row_count bigint")


LOOKUP_TABLES_REFRESH_SQL = "WITH" + LOOKUP_CTES + """
SELECT 'userpartner_lookup' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM user_channels
UNION ALL SELECT 'programmaxseqlookup', CAST(count(*) AS BIGINT) FROM program_lengths
UNION ALL SELECT 'program_experience', CAST(count(*) AS BIGINT) FROM program_starts
"""

SNAPSHOT_PREFIX = "snapshot_"


def source_snapshot_ingest(ctx: JobContext) -> DataFrame:
    """Copies the seven sources, under declared schemas, into the warehouse.

    Every schema is checked before anything is written, so a missing or
    mistyped column fails the job with no snapshot touched.
    """
    tables = {n: ctx.sources.declared(n) for n in SOURCE_TABLES}
    counts = []
    for name, df in tables.items():
        written = ctx.write(df, SNAPSHOT_PREFIX + name)
        counts.append((name, df.count(), written.count()))
    return ctx.spark.createDataFrame(counts, "table_name string, rows_read bigint, "
                                             "rows_written bigint")


SOURCE_SNAPSHOT_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) AS BIGINT) AS rows_written FROM {name}" for name in SOURCE_TABLES)


def schedule_reconciliation(ctx: JobContext) -> DataFrame:
    """Writes what became of each planned lesson, the plan's rows without a known lesson, and
    the calls that nobody planned; returns the first of these tables."""
    src = ctx.sources
    with (ctx.step(sc.with_lesson(sc.dialled_calls(src.campaign), src.programseq)) as calls,
          ctx.step(sc.with_lesson(src.planned_call, src.programseq)) as plan):
        ctx.write(plan.where("sequence_index is null").drop("sequence_index"), names.QUARANTINED_PLAN)
        ctx.write(sc.unplanned_calls(plan, calls), names.UNPLANNED_CALLS)
        return ctx.write(sc.reconciled_lessons(plan, calls), names.RECONCILED_LESSONS)


def phone_history_refresh(ctx: JobContext) -> DataFrame:
    """Writes the dated phone numbers of each enrolment with their calls; returns the table."""
    src = ctx.sources
    with (ctx.step(ph.phone_periods(src.experience)) as periods,
          ctx.step(sc.dialled_calls(src.campaign).select("user_id", "program_id", "attempted_timestamp", "status")) as calls):
        return ctx.write(ph.phone_history(periods, calls), names.PHONE_HISTORY)


def engagement_cube(ctx: JobContext) -> DataFrame:
    """Writes the cells of all dimensions, which answer any further slice, and the slices by up to two; returns these."""
    cells = ctx.write(cb.engagement_cells(ctx.listening_fact(), ctx.sources.users), names.ENGAGEMENT_CELLS)
    return ctx.write(cb.slices(cells, cb.up_to_two()), names.ENGAGEMENT_SLICES)
