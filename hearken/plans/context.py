"""What a job needs: the session, the source tables and the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearken.operators import dimensions as dims
from hearken.operators.listening import LISTEN_RATE_COLUMNS, listen_rate_view, listening_fact
from hearken.session import checkpoint_root, configure
from hearken.sources import fs
from hearken.sources.catalog import SourceTables
from hearken.sources.warehouse import Warehouse

# Warehouse table names, as the reporting tools read them.
USER_CHANNELS = "userpartner_lookup"
PROGRAM_LENGTHS = "programmaxseqlookup"
PROGRAM_STARTS = "program_experience"
LISTENING_FACT = "mainfact"
MONTHLY_LISTENING = "aggmonth"
ENGAGEMENT_TIERS = "hmlmonth"
TIER_COUNTS = "year2020hml"
COMPLETED_CALL_FACT = "campaignfact"
CALL_FACT_MONTHS = "campaignfact_added"
PROGRAM_MONTH_TOTALS = "aggregatefacts"
CUMULATIVE_PROGRESS = "aggregatefacts_cum"
PACE_TIERS = "hmlfact"
ALL_CALL_FACT = "campaignFact"
SAMPLE_TABLE = "dummy"
CLEAN_CALLS = "campaign_clean"
QUARANTINED_CALLS = "campaign_quarantine"
CURRENT_CALLS = "campaign_current"
RAW_CALLS = "campaign_raw"
ENROLLED_CALLS = "enrolled_call"
WAITING_CALLS = "waiting_call"
RECONCILED_LESSONS = "lesson_outcome"
QUARANTINED_PLAN = "planned_call_quarantine"
UNPLANNED_CALLS = "unplanned_call"
PHONE_HISTORY = "phone_history"
ENGAGEMENT_CELLS = "engagement_cells"
ENGAGEMENT_SLICES = "engagement_slices"

# Tables kept by calendar month, so month-filtered reads prune partitions
# and the incremental refresh can replace single months.
MONTH_PARTITION = "deploymonth_abs"


# Setting with the path of a table to use in place of the derived ``listen_rate`` view, such
# as one with seconds that the phone provider corrected.
LISTEN_RATE_CONF = "hearken.listen_rate.path"


@dataclass
class Lookups:
    user_channels: DataFrame
    program_lengths: DataFrame
    program_starts: DataFrame


@dataclass
class JobContext:
    spark: SparkSession
    sources: SourceTables
    warehouse: Warehouse
    ready_rates: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str,
             warehouse_root: str | None = None) -> JobContext:
        configure(spark)
        wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.for_session(spark)
        rates = spark.conf.get(LISTEN_RATE_CONF, None)
        return cls(spark, SourceTables(spark, source_dir), wh, spark.read.parquet(rates) if rates else None)

    @cached_property
    def lookups(self) -> Lookups:
        """The three lookups computed from the sources (not written)."""
        s = self.sources
        return Lookups(dims.user_channels(s.users, s.partner, s.channel),
                       dims.program_lengths(s.programseq),
                       dims.program_starts(s.experience))

    def enrolled(self, lookups: Lookups | None = None) -> DataFrame:
        """The enrolment dimension.  Users, partners and channels come straight
        from the sources (one map-side pass); the per-pair and per-program
        lookups come from ``lookups`` (by default computed, or as written)."""
        lk = lookups or self.lookups
        s = self.sources
        return dims.enrolments(lk.program_starts,
                               dims.user_profiles(s.users, s.partner, s.channel),
                               lk.program_lengths)

    def listen_rate(self, campaign: DataFrame | None = None) -> DataFrame:
        """The calls of the engagement tables: a ready-made view if there is one, else derived.

        The calls of a given ``campaign`` are always derived.
        """
        if self.ready_rates is not None and campaign is None:
            return self.ready_rates.select(*LISTEN_RATE_COLUMNS)
        src = self.sources
        return listen_rate_view(campaign if campaign is not None else src.campaign, src.content)

    def listening_fact(self, lookups: Lookups | None = None) -> DataFrame:
        return listening_fact(self.listen_rate(), self.enrolled(lookups))

    def write(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        """Publish ``df`` as table ``name`` and return the version written.

        Later steps read this version, which stays as it is even if another job replaces
        the table meanwhile.
        """
        return self.warehouse.publish(df, name, partition_by)

    @contextmanager
    def step(self, df: DataFrame) -> Iterator[DataFrame]:
        """The rows of ``df``, stored in the checkpoint folder for as long as the block runs."""
        folder = f"{checkpoint_root(self.spark)}/steps/{uuid.uuid4().hex}"
        try:
            df.write.parquet(folder)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            fs.delete(self.spark, folder)

    def write_lookups(self) -> Lookups:
        lk = self.lookups
        return Lookups(self.write(lk.user_channels, USER_CHANNELS),
                       self.write(lk.program_lengths, PROGRAM_LENGTHS),
                       self.write(lk.program_starts, PROGRAM_STARTS))
