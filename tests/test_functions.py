import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearken.functions import (
    capped_seconds,
    elapsed_months,
    engagement_tier,
    month_index,
    pace_tier,
    safe_ratio,
    tenure_bucket,
)


def one(spark, expr, schema, *row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_month_index_epoch(spark):
    schema = "t timestamp_ntz"
    assert one(spark, month_index("t"), schema, dt.datetime(2020, 1, 1)) == 37
    assert one(spark, month_index("t"), schema, dt.datetime(2016, 12, 31, 23)) == 0
    assert one(spark, month_index("t"), schema, None) is None


@pytest.mark.parametrize("start,end,expected", [
    ("2020-01-31", "2020-02-29", 0),   # no month-end rule
    ("2020-03-10", "2020-03-05", -1),  # negative spans are whole months too
    ("2020-01-15", "2020-02-15", 1),
    ("2020-01-15", "2020-02-14", 0),
    ("2019-12-31", "2021-01-31", 13),
])
def test_elapsed_months(spark, start, end, expected):
    s = dt.date.fromisoformat(start)
    e = dt.datetime.fromisoformat(end + " 23:59:00")
    assert one(spark, elapsed_months("s", "e"), "s date, e timestamp_ntz", s, e) == expected


def test_elapsed_months_null(spark):
    assert one(spark, elapsed_months("s", "e"), "s date, e timestamp_ntz", None,
               dt.datetime(2020, 1, 1)) is None


def test_elapsed_months_agrees_with_brute_force(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 730, 7)]
    pairs = [(a, dt.datetime.combine(b, dt.time(12))) for a in days[::5] for b in days]
    df = spark.createDataFrame(pairs, "s date, e timestamp_ntz")
    got = {(r.s, r.e): r.m for r in df.select("s", "e", elapsed_months("s", "e").alias("m"))
           .collect()}
    for a, b in pairs:
        want = (b.year - a.year) * 12 + b.month - a.month - (1 if b.day < a.day else 0)
        assert got[(a, b)] == want


def test_capped_seconds_keeps_nulls(spark):
    schema = "h int, d int"
    assert one(spark, capped_seconds("h", "d"), schema, 250, 100) == 100
    assert one(spark, capped_seconds("h", "d"), schema, None, 100) is None
    assert one(spark, capped_seconds("h", "d"), schema, 30, None) == 30
    assert one(spark, capped_seconds("h", "d"), schema, -1, 100) == -1


def test_safe_ratio(spark):
    schema = "n bigint, d bigint"
    assert one(spark, safe_ratio("n", "d"), schema, 1, 4) == 0.25
    assert one(spark, safe_ratio("n", "d"), schema, 1, 0) is None
    assert one(spark, safe_ratio("n", "d"), schema, None, 4) is None


@pytest.mark.parametrize("tenure,share,label", [
    (-1, 0.9, "NA"),
    (0, 0.049, "0-Very Low"),
    (0, 0.05, "1-Low"),
    (0, 0.25, "2-Medium"),
    (0, 0.5, "3-High"),
    (0, None, "3-High"),
    (None, 0.1, "1-Low"),
])
def test_engagement_tier(spark, tenure, share, label):
    got = one(spark, engagement_tier("t", "s"), "t int, s double", tenure, share)
    assert got == label


@pytest.mark.parametrize("tenure,bucket", [(0, 1), (1, 3), (2, 3), (3, 6), (5, 6), (6, 12),
                                           (13, 12), (None, 12)])
def test_tenure_bucket(spark, tenure, bucket):
    assert one(spark, tenure_bucket("t"), "t int", tenure) == bucket


@pytest.mark.parametrize("lessons,months,label", [(5, 1, "M"), (4, 1, "L"), (30, 3, "M"),
                                                  (61, 6, "H"), (10, 0, "NA")])
def test_pace_tier(spark, lessons, months, label):
    assert one(spark, pace_tier("l", "m"), "l bigint, m int", lessons, months) == label


def test_engagement_tier_rejects_wrong_cut_count(spark):
    with pytest.raises(ValueError):
        engagement_tier(F.lit(0), F.lit(0.1), cuts=(0.1, 0.2))
