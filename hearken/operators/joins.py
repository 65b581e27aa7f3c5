"""Join helpers with an explicit size bound on what is broadcast."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.sources import fs

# Largest lookup, in rows, that is shipped whole to every task.  The fixed
# lookups (channels, partners, lesson slots, episodes, programs) hold a few
# thousand rows; a million narrow rows is still only tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


# Answers of earlier size checks.  A check depends only on the plan and the
# files it reads, so it is keyed by the plan's semantic hash and each input
# file's modification time and length; a changed file is a new key.
_CHECKED: OrderedDict = OrderedDict()
_CHECKED_ENTRIES = 256
_CHECKED_MAX_FILES = 16


def _check_key(df: DataFrame, max_rows: int) -> tuple | None:
    files = df.inputFiles()
    if not files or len(files) > _CHECKED_MAX_FILES:
        return None
    stamps = tuple(sorted((f, fs.file_stamp(df.sparkSession, f)) for f in files))
    if any(stamp is None for _, stamp in stamps):
        return None
    return df.semanticHash(), max_rows, stamps


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more).

    Lookups read from a few unchanged files are counted once per process.
    """
    key = _check_key(df, max_rows)
    if key is not None and key in _CHECKED:
        _CHECKED.move_to_end(key)
        return _CHECKED[key]
    fits = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _CHECKED[key] = fits
        while len(_CHECKED) > _CHECKED_ENTRIES:
            _CHECKED.popitem(last=False)
    return fits


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left
    to the planner, which shuffles both sides (sort-merge join, with
    adaptive skew splitting) instead of building an oversized hash table.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# A key is hot when it holds more rows than a task should handle alone.  Hot
# keys are found with one aggregation over the key columns (combined
# map-side).  Each is cut into about rows / HOT_KEY_ROWS salted parts, so no
# task of the join holds much more than HOT_KEY_ROWS rows of one key.  There
# are fewer hot keys than rows(big) / HOT_KEY_ROWS: at most 500,000 in a
# trillion rows, small enough to broadcast.
HOT_KEY_ROWS = 2_000_000
_SALTS, _SALT = "_salts", "_salt"


def hot_keys(big: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """All keys of ``big`` holding more than ``hot_rows`` rows, each with the number
    of parts (``_salts``) to cut it into.
    """
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > hot_rows)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias(_SALTS)))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str],
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join of a large, possibly skewed side with a keyed dimension.

    Rows of a hot key are spread over its parts by a hash of the whole row
    (deterministic, so retried tasks place rows the same way); the
    dimension's rows for that key are repeated once per part.  Other keys
    join as usual.  The result equals ``big.join(small, keys)``.
    """
    hot = F.broadcast(hot_keys(big, keys, hot_rows))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, keys, "left")
                  .withColumn(_SALT, F.when(F.col(_SALTS).isNotNull(),
                                            F.pmod(row_hash, F.col(_SALTS).cast("long")))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop(_SALTS))
    parts = F.when(F.col(_SALTS).isNotNull(), F.sequence(F.lit(0), F.col(_SALTS) - 1)).otherwise(
        F.array(F.lit(0)))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn(_SALT, F.explode(parts)).drop(_SALTS))
    return salted_big.join(salted_small, [*keys, _SALT]).drop(_SALT)
