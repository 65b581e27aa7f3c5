"""Month-by-month maintenance of the engagement tables.

``mainfact``, ``aggmonth`` and ``hmlmonth`` are kept partitioned by calendar
month.  New or changed call rows only affect the months they fall in: the
fact rows they produce are merged into those months of ``mainfact`` and the
monthly tables are recomputed for those months alone.  The chart table is
small and is recomputed in full.

The merge is exact because every column of the fact is a maximum or a
minimum over calls (the lookups being unchanged between runs): merging the
stored rows of a month with the rows of new calls by the same maximum or
minimum gives what a full rebuild over all calls gives.  It is also
idempotent, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.operators import listening as lg
from hearken.plans import context as names
from hearken.plans.context import MONTH_PARTITION, JobContext, Lookups
from hearken.plans.merges import MergedRows
from hearken.plans.store import PartitionedTable, materialise
from hearken.session import ensure_checkpoint_dir

L, I, D = T.LongType(), T.IntegerType(), T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FACT_SCHEMA = _schema(("user_id", L), ("usr_months_in", I), ("progstartmonth_abs", I),
                      ("deploymonth_abs", I), ("ab_months_in", I), ("program_id", L),
                      ("prog_start", D), ("listen_secs_capped", I), ("duration_sec", I),
                      ("content_id", L), ("channel_id", L), ("maxseq", I))
MONTHLY_SCHEMA = _schema(("user_id", L), ("deploymonth_abs", I), ("ab_months_in", I),
                         ("usr_months_in", I), ("progstartmonth_abs", I), ("duration_secs", L),
                         ("listen_secs_capped", L), ("maxseq", I))
TIERS_SCHEMA = _schema(("user_id", L), ("usr_months_in", I), ("deploymonth_abs", I),
                       ("listen_secs_capped", L), ("duration_secs", L),
                       ("consume_frac", T.DoubleType()), ("hml", T.StringType()))
FACT_KEY = ("user_id", "program_id", "deploymonth_abs", "content_id")


def merge_fact(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge fact rows by key: the same maxima and minima a full rebuild takes."""
    rows = stored.unionByName(new.select(*stored.columns))
    return (rows.groupBy(*FACT_KEY)
            .agg(F.max("usr_months_in").alias("usr_months_in"),
                 F.max("progstartmonth_abs").alias("progstartmonth_abs"),
                 F.max("ab_months_in").alias("ab_months_in"),
                 F.min("prog_start").alias("prog_start"),
                 F.max("listen_secs_capped").alias("listen_secs_capped"),
                 F.max("duration_sec").alias("duration_sec"),
                 F.min("channel_id").alias("channel_id"),
                 F.max("maxseq").alias("maxseq")))


class MonthlyEngagementStore:
    """mainfact, aggmonth and hmlmonth kept by month, with the chart beside them."""

    def __init__(self, ctx: JobContext, lookups: Lookups, prefix: str = ""):
        wh = ctx.warehouse
        self.ctx = ctx
        self.enrolled = ctx.enrolled(lookups)
        self.fact = PartitionedTable(wh, prefix + names.LISTENING_FACT, FACT_SCHEMA,
                                     MONTH_PARTITION)
        self.monthly = PartitionedTable(wh, prefix + names.MONTHLY_LISTENING, MONTHLY_SCHEMA,
                                        MONTH_PARTITION)
        self.tiers = PartitionedTable(wh, prefix + names.ENGAGEMENT_TIERS, TIERS_SCHEMA,
                                      MONTH_PARTITION)
        self.chart_name = prefix + names.TIER_COUNTS

    def fact_rows(self, calls: DataFrame) -> DataFrame:
        """Fact rows contributed by some call rows alone."""
        return lg.listening_fact(self.ctx.listen_rate(calls), self.enrolled)

    def load(self, calls: DataFrame, chart: bool = True) -> None:
        """Replace every table with a build over ``calls``."""
        fact = self.fact.overwrite(self.fact_rows(calls))
        monthly = self.monthly.overwrite(lg.monthly_listening(fact))
        self.tiers.overwrite(lg.engagement_tiers(monthly))
        if chart:
            self.refresh_chart()

    def apply(self, calls: DataFrame, chart: bool = True) -> list:
        """Fold new or changed call rows in; returns the months replaced.

        ``chart=False`` leaves the chart table for a later ``refresh_chart``,
        when several batches are folded in one run.
        """
        ensure_checkpoint_dir(self.ctx.spark)
        new = self.fact_rows(calls).checkpoint(eager=True)
        months = self.fact.merge(new, merge_fact, keys=FACT_KEY)
        if months:
            for table, rows in ((self.monthly, lambda: lg.monthly_listening(
                                    self.fact.read_parts(months))),
                                (self.tiers, lambda: lg.engagement_tiers(
                                    self.monthly.read_parts(months)))):
                df = rows()
                if table.exists():
                    table.replace(df)
                else:
                    table.overwrite(df)
            if chart:
                self.refresh_chart()
        return months

    def compact(self, months: list | None = None) -> None:
        """Fold the small files left by many merges; rows do not change."""
        for table in (self.fact, self.monthly, self.tiers):
            table.compact(months)

    def refresh_chart(self) -> DataFrame:
        return self.ctx.write(lg.tier_counts(self.tiers.read()), self.chart_name)


def incremental_month_refresh(ctx: JobContext) -> DataFrame:
    """Bring the monthly tables up to date with call rows not seen before; returns hmlmonth.

    The first run loads everything.  Later runs fold in new rows, replacing only the calendar
    months they touch, whatever their timestamps; without new rows only the chart is written.
    The tables lie in the warehouse folder ``by_month``, apart from those of full rebuilds.
    The result equals a full rebuild over all calls.
    """
    calls = ctx.sources.campaign
    store = MonthlyEngagementStore(ctx, ctx.lookups, prefix="by_month/")
    merged = MergedRows(ctx.warehouse, store.fact.name, ctx.sources.path("campaign"), ["id", "updated_on"])
    if merged.started():
        new = materialise(merged.new(calls))
        if not new.isEmpty():
            store.apply(new, chart=False)
            merged.record(new)
    else:
        store.load(calls, chart=False)
        merged.record(calls, first=True)
    store.refresh_chart()
    return store.tiers.read()
