"""Keyed merges: bringing a stored table up to date with a batch of rows.

Each merge is a pure function ``(stored, batch) -> merged`` and is
idempotent: merging the same batch twice gives the same table, so a replayed
batch after a failure changes nothing.  They are also order-free, so any
split of the input into batches ends at the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast

CALL_COLUMNS = ("id", "experience_id", "user_id", "program_id", "programseq_id", "content_id",
                "deploy_datetime", "attempted_timestamp", "call_start_time", "call_end_time",
                "status", "listen_secs", "updated_on")


def latest_versions(calls: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """One row per ``key``: the row with the latest ``version``.

    Rows that share key and version are copies, so the choice is unique.
    Taking the maximum of a struct led by the version keeps the whole row and
    aggregates partially before the shuffle, so copies and older versions
    collapse map-side.
    """
    rest = [c for c in calls.columns if c not in (key, version)]
    return (calls.groupBy(key)
            .agg(F.max(F.struct(version, *rest)).alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in (version, *rest)])
            .select(*calls.columns))


def merge_latest(stored: DataFrame, batch: DataFrame, key: str = "id",
                 version: str = "updated_on") -> DataFrame:
    """Insert new keys; replace a stored row only by a later version."""
    return latest_versions(stored.unionByName(batch.select(*stored.columns)), key, version)


def merge_earliest(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   value: str, source: str | None = None) -> DataFrame:
    """Keep the smallest non-NULL ``value`` per key (NULL if only NULLs were seen).

    ``source`` names the batch column that feeds ``value`` when it differs.
    """
    incoming = batch.select(*keys, F.col(source or value).alias(value))
    return (stored.select(*keys, value).unionByName(incoming)
            .groupBy(*keys).agg(F.min(value).alias(value)))


def replace_by_key(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` win; stored rows whose key is not updated stay.

    ``updates`` must hold one row per key (as emitted by a stateful stream
    in update mode, which carries the full current value of a key).
    """
    kept = stored.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def split_by_batch_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                        max_rows: int = BROADCAST_ROW_LIMIT
                        ) -> tuple[DataFrame, DataFrame] | None:
    """Split ``stored`` into rows whose key the batch lacks and rows whose key it has.

    Only when the batch's distinct keys fit a broadcast (else None): then the
    split is two broadcast-filtered scans, and stored rows are never shuffled.
    A merge that treats keys independently need only see the second part.
    Keys match NULL to NULL.
    """
    hits = batch.select(*[F.col(k).alias(f"_hit_{k}") for k in keys]).distinct()
    if not fits_broadcast(hits, max_rows):
        return None
    hits = F.broadcast(hits)
    cond = reduce(lambda a, b: a & b,
                  [stored[k].eqNullSafe(hits[f"_hit_{k}"]) for k in keys])
    return stored.join(hits, cond, "left_anti"), stored.join(hits, cond, "left_semi")
