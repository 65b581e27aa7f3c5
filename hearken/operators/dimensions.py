"""Lookup tables the facts join to, and the enrolment dimension built from them.

* ``user_channels``   -- each user's acquisition channel, through the partner.
* ``program_lengths`` -- each program's highest lesson number.
* ``program_starts``  -- the earliest start date of each user in each program.
* ``enrolments``      -- one row per (user, program) with everything the call
  facts need from the lookups: sign-up time, program start, channel and
  program length.

The call facts join the (large) call log once, to ``enrolments``, on
(user_id, program_id).  Joining on both keys spreads a heavy user -- such
as a staff test line enrolled in every program -- over many partitions; the
remaining skew is split by adaptive execution.  The fixed-size lookups
(channels, partners, programs) are broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.operators.joins import bounded_broadcast
from hearken.operators.sqlparts import LOOKUP_CTES

USER_CHANNELS_COLUMNS = ("id", "channel_id", "name")
PROGRAM_LENGTHS_COLUMNS = ("program_id", "maxseq")
PROGRAM_STARTS_COLUMNS = ("user_id", "program_id", "prog_start")
ENROLMENT_COLUMNS = ("user_id", "program_id", "prog_start", "created_on", "channel_id",
                     "maxseq")


def _user_channel_rows(users: DataFrame, partner: DataFrame, channel: DataFrame,
                       *extra: str) -> DataFrame:
    partners = bounded_broadcast(
        partner.select(F.col("id").alias("partner_id"), "channel_id")
        .where(F.col("channel_id").isNotNull()))
    channels = bounded_broadcast(channel.select(F.col("id").alias("channel_id"), "name"))
    return (users.select("id", "partner_id", *extra).where(F.col("partner_id").isNotNull())
            .join(partners, "partner_id")
            .join(channels, "channel_id"))


def user_channels(users: DataFrame, partner: DataFrame, channel: DataFrame) -> DataFrame:
    """Users with a known partner whose channel is known: (id, channel_id, name).

    Users with a NULL or unknown partner, or whose partner has a NULL or
    unknown channel, drop out.  Channel names are kept exactly as stored.
    Both lookups are broadcast, so the users table is never shuffled.
    """
    return _user_channel_rows(users, partner, channel).select("id", "channel_id", "name")


def user_profiles(users: DataFrame, partner: DataFrame, channel: DataFrame) -> DataFrame:
    """(user_id, created_on, channel_id) of the users in ``user_channels``.

    The same broadcast joins as ``user_channels``, carrying the sign-up time,
    so the facts get both from one pass over users without a shuffle.
    """
    return (_user_channel_rows(users, partner, channel, "created_on")
            .select(F.col("id").alias("user_id"), "created_on", "channel_id"))


def program_lengths(programseq: DataFrame) -> DataFrame:
    """Highest non-NULL ``sequence_index`` per program (not a slot count)."""
    return (programseq.groupBy("program_id")
            .agg(F.max("sequence_index").cast("int").alias("maxseq")))


def program_starts(experience: DataFrame) -> DataFrame:
    """Earliest non-NULL ``start_date`` per (user_id, program_id).

    A phone-number change adds an experience row for the same pair; the pair
    still gives one row, with the earliest date.
    """
    return (experience.groupBy("user_id", "program_id")
            .agg(F.min("start_date").alias("prog_start")))


def programs_per_user(starts: DataFrame) -> DataFrame:
    """Number of distinct programs each user enrolled in, from ``program_starts``."""
    return starts.groupBy("user_id").agg(F.count(F.lit(1)).alias("programs"))


def enrolments(starts: DataFrame, profiles: DataFrame, lengths: DataFrame) -> DataFrame:
    """(user, program) pairs that have a user row, a channel and a program length.

    This is the inner join of ``program_starts`` with ``users``,
    ``user_channels`` (both through ``user_profiles``) and
    ``program_lengths``; every call fact inherits its drops from it.
    """
    return (starts.join(profiles, "user_id")
            .join(bounded_broadcast(lengths.select("program_id", "maxseq")), "program_id")
            .select(*ENROLMENT_COLUMNS))


USER_CHANNELS_SQL = "WITH" + LOOKUP_CTES + "\nSELECT id, channel_id, name FROM user_channels"
PROGRAM_LENGTHS_SQL = ("WITH" + LOOKUP_CTES
                       + "\nSELECT program_id, CAST(maxseq AS INTEGER) AS maxseq FROM program_lengths")
PROGRAM_STARTS_SQL = "WITH" + LOOKUP_CTES + "\nSELECT user_id, program_id, prog_start FROM program_starts"
PROGRAMS_PER_USER_SQL = """
SELECT user_id, CAST(count(DISTINCT program_id) AS BIGINT) AS programs
FROM experience GROUP BY user_id
"""
