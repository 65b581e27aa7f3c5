"""Size-checked broadcasts and the hot-key split equal plain joins."""

import contextlib
import io

from pyspark.sql import functions as F

from hearken.operators import lessons as ls
from hearken.operators.joins import bounded_broadcast, hot_keys, salted_join
from hearken.plans.context import JobContext


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    assert "BroadcastHashJoin" in plan_text(spark.range(100).join(bounded_broadcast(small), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100)
        joined = spark.range(100).join(bounded_broadcast(big, max_rows=50), "id")
        assert "BroadcastHashJoin" not in plan_text(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_equals_plain_join(spark):
    # made-up rows: key 1 holds most of the big side, key 3 has no dimension row
    big = spark.createDataFrame([(i, 1 if i % 10 else i % 3 + 1) for i in range(500)],
                                "id bigint, k bigint")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    hot = [(r.k, r._salts) for r in hot_keys(big, ["k"], hot_rows=100).collect()]
    assert hot == [(1, 5)]  # 450 rows in parts of at most about 100
    salted = salted_join(big, small, ["k"], hot_rows=100)
    assert rows(salted) == rows(big.join(small, "k"))


def test_salted_join_spreads_a_hot_key(spark):
    big = spark.createDataFrame([(i, 1) for i in range(800)], "id bigint, k bigint")
    small = spark.createDataFrame([(1, "a")], "k bigint, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = salted_join(big, small, ["k"], hot_rows=100)
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(sizes) > 1
        assert max(r["count"] for r in sizes) < 800
        assert out.count() == 800
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_call_facts_unchanged_by_hot_key_split(spark, small_dir, tmp_path):
    ctx = JobContext.open(spark, small_dir, str(tmp_path))
    s = ctx.sources
    plain = ls.completed_call_fact(s.campaign, s.programseq, ctx.enrolled())
    split = ls.completed_call_fact(s.campaign, s.programseq, ctx.enrolled(), hot_rows=20)
    assert rows(split) == rows(plain)
    assert rows(ls.all_call_fact(s.campaign, ctx.enrolled(), hot_rows=20)) == \
        rows(ls.all_call_fact(s.campaign, ctx.enrolled()))


def test_size_check_memo_follows_the_files(spark, tmp_path):
    from hearken.operators.joins import fits_broadcast

    path = str(tmp_path / "lookup")
    spark.range(10).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), max_rows=20)
    assert fits_broadcast(spark.read.parquet(path), max_rows=20)  # answered from the memo
    spark.range(30).write.mode("overwrite").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), max_rows=20)
