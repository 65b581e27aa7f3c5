"""Joins of many or large rows with few keys, where rows without a partner are not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that mark the hashes of keys, sent to all executors 64 to a row whatever the number of keys.
SLOTS = 1 << 24


def split_by_keys(rows: DataFrame, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose column ``name`` may be among those of ``keys``, and all others, whose is not.

    The first part holds every row with a partner and, by chance, some without, so an exact join
    should follow.  The more keys there are, the more rows are in it.
    """
    slot = F.pmod(F.xxhash64(F.col(name).cast(keys.schema[name].dataType)), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6).alias("_word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit")
    marks = keys.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    held = F.coalesce(F.getbit("_bits", "_bit"), F.lit(0)) == 1
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` whose column ``name`` is null or not among those of ``keys``."""
    possible, others = split_by_keys(rows, keys, name)
    return others.unionByName(possible.join(keys.select(name), name, "left_anti").select(*rows.columns))
