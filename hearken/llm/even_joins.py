"""Joins that stay even where one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this part of all rows, so there are at most as many hot keys.
PARTS = 10_000


def even_join(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key.

    The column ``count`` of ``keyed`` tells how many of ``rows`` have the key.  Rows with hot
    keys stay where they are and meet their few partners there; only the others are shuffled.
    Both tables are read twice, so they should be stored ones.
    """
    most = rows.count() / PARTS
    hot, cold = keyed.where(F.col(count) > most), keyed.where(F.col(count) <= most)
    return (rows.join(F.broadcast(hot), keys).unionByName(
        rows.join(F.broadcast(hot.select(keys)), keys, "left_anti").join(cold, keys)))
