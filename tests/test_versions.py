"""Published tables keep their versions apart."""

import glob
import os

from pyspark.sql import functions as F

from hearken.plans.context import JobContext
from hearken.plans.refresh import engagement_warehouse_refresh
from hearken.sources.warehouse import Warehouse
from tests import fixtures


def ids(df):
    return sorted(r.id for r in df.collect())


def test_readers_of_a_replaced_table_finish(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert not wh.exists("t")
    first = wh.publish(spark.range(3), "t")
    opened = wh.read("t")
    # The new version may be made from the old one.
    second = wh.publish(opened.select((F.col("id") + 10).alias("id")), "t")
    assert ids(opened) == ids(first) == [0, 1, 2]
    assert ids(wh.read("t")) == ids(second) == [10, 11, 12]


def test_a_version_counts_only_once_it_is_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    for before in (None, [0, 1]):
        if before:
            wh.publish(spark.range(2), "t")
        try:
            wh.publish(broken, "t")
        except Exception as error:
            assert "stopped" in str(error)
        assert wh.exists("t") == bool(before)
    assert ids(wh.read("t")) == [0, 1]


def test_superseded_versions_are_listed_after_their_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    folders = []
    for n in range(1, 4):
        wh.publish(spark.range(n), "t")
        folders.append(wh.location("t"))
    assert wh.superseded("t", hours=1) == []
    assert wh.superseded("t", hours=0) == folders[:2]
    markers = sorted(glob.glob(f"{tmp_path}/t/_current/*"))
    os.utime(markers[1], (0, 0))
    assert wh.superseded("t", hours=1) == folders[:1]


def test_partitioned_and_catalog_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, 5), (2, None)], "id long, month int")
    stored = wh.publish(rows, "m", ["month"])
    assert stored.columns == ["id", "month"] and sorted(map(tuple, stored.collect())) == [(1, 5), (2, None)]
    for n in (2, 3):
        assert wh.save_catalog_table(spark.range(n), "versioned_numbers").count() == n
        assert spark.sql("SELECT count(*) AS n FROM versioned_numbers").first().n == n
    spark.sql("DROP TABLE versioned_numbers")


def test_a_refresh_writes_every_table_once(spark, tmp_path):
    fixtures.write_sources(spark, str(tmp_path / "src"))
    for run in (1, 2):
        engagement_warehouse_refresh(JobContext.open(spark, str(tmp_path / "src"), str(tmp_path / "wh"))).collect()
        versions = {t: len(os.listdir(tmp_path / "wh" / t / "_versions")) for t in os.listdir(tmp_path / "wh")}
        assert set(versions.values()) == {run} and len(versions) == 7, versions
