"""Declared schemas, the warehouse store and the JDBC reader and writer."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from hearken.plans import refresh
from hearken.plans.context import JobContext
from hearken.sources.catalog import SchemaMismatch, SourceTables, read_source
from hearken.sources.jdbc import JdbcSourceTables, JdbcStore, JdbcWarehouse
from hearken.sources.warehouse import Warehouse, WriteToInput
from tests import fixtures


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_read_source_declares_types(spark, small_dir):
    df = read_source(spark, small_dir, "campaign")
    assert dict(df.dtypes)["deploy_datetime"] == "timestamp_ntz"
    assert dict(df.dtypes)["listen_secs"] == "int"


def test_missing_required_column_fails_before_any_write(spark, tmp_path):
    src = tmp_path / "src"
    fixtures.write_sources(spark, str(src))
    users = spark.read.parquet(str(src / "users.parquet")).drop("created_on")
    users.write.mode("overwrite").parquet(str(tmp_path / "bad" / "users.parquet"))
    for name in ("channel", "partner", "programseq", "content", "experience", "campaign"):
        spark.read.parquet(str(src / f"{name}.parquet")).write.parquet(
            str(tmp_path / "bad" / f"{name}.parquet"))
    ctx = JobContext.open(spark, str(tmp_path / "bad"), str(tmp_path / "wh"))
    with pytest.raises(SchemaMismatch):
        refresh.source_snapshot_ingest(ctx)
    assert not ctx.warehouse.exists("snapshot_channel")


def test_mistyped_column_fails(spark, tmp_path):
    spark.createDataFrame([("x", "direct")], "id string, name string").write.parquet(
        str(tmp_path / "channel.parquet"))
    with pytest.raises(SchemaMismatch):
        SourceTables(spark, str(tmp_path)).channel


def test_zoned_timestamps_are_accepted(spark, tmp_path):
    spark.sql("SELECT 1L AS id, 10L AS partner_id, timestamp'2020-01-01 10:00:00' AS created_on, "
              "'hi' AS language").write.parquet(str(tmp_path / "users.parquet"))
    df = SourceTables(spark, str(tmp_path)).users
    assert dict(df.dtypes)["created_on"] == "timestamp_ntz"


def test_snapshot_round_trip(spark, tmp_path):
    fixtures.write_sources(spark, str(tmp_path / "src"))
    ctx = JobContext.open(spark, str(tmp_path / "src"), str(tmp_path / "wh"))
    report = {r["table_name"]: (r["rows_read"], r["rows_written"])
              for r in refresh.source_snapshot_ingest(ctx).collect()}
    assert report["campaign"] == (74, 74)
    assert len(report) == 7
    src = ctx.sources.campaign
    snap = ctx.warehouse.read("snapshot_campaign")
    assert src.exceptAll(snap).count() == 0 and snap.exceptAll(src).count() == 0


def test_never_overwrites_an_input(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    t = wh.overwrite(spark.range(3), "t")
    with pytest.raises(WriteToInput):
        wh.overwrite(t.withColumn("id", F.col("id") + 1), "t")
    assert wh.read("t").count() == 3


def test_rerun_gives_identical_tables(spark, tmp_path):
    fixtures.write_sources(spark, str(tmp_path / "src"))
    ctx = JobContext.open(spark, str(tmp_path / "src"), str(tmp_path / "wh"))
    first = sorted(refresh.engagement_warehouse_refresh(ctx).collect())
    fact1 = sorted(ctx.warehouse.read("mainfact").collect())
    second = sorted(refresh.engagement_warehouse_refresh(ctx).collect())
    assert first == second
    assert fact1 == sorted(ctx.warehouse.read("mainfact").collect())


def test_jdbc_round_trip_with_partitioned_read(spark, tmp_path):
    store = JdbcStore(f"jdbc:derby:memory:{tmp_path.name};create=true",
                      driver="org.apache.derby.jdbc.EmbeddedDriver")
    calls = fixtures.sources(spark)["campaign"].select("id", "user_id", "status", "listen_secs")
    store.write(calls, "CALLS", string_columns={"status": 16})
    back = store.read(spark, "CALLS", partition_column="id", lower_bound=1, upper_bound=74,
                      num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, calls.collect()))
    completed = back.where(F.col("status") == "completed")
    assert "EqualTo(status,completed)" in plan_text(completed)
    assert completed.count() == calls.where(F.col("status") == "completed").count()
    store.write(calls.limit(5), "CALLS", string_columns={"status": 16})
    assert store.read(spark, "CALLS").count() == 5


def test_failed_database_write_leaves_the_old_table(spark, tmp_path):
    store = JdbcStore(f"jdbc:derby:memory:fail{tmp_path.name};create=true",
                      driver="org.apache.derby.jdbc.EmbeddedDriver")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(
        F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.write(failing, "totals")
    assert not store.exists(spark, "totals")
    store.write(spark.range(5), "totals")
    with pytest.raises(Exception, match="lost"):
        store.write(failing, "totals")
    assert store.read(spark, "totals").count() == 5
    tables = store.read(spark, "(select tablename from sys.systables where tabletype = 'T') t")
    assert [row[0] for row in tables.collect()] == ["TOTALS"]
    store.write(spark.range(7), "totals")
    assert store.exists(spark, "totals") and store.read(spark, "totals").count() == 7
    warehouse = JdbcWarehouse(spark, store)
    assert warehouse.publish(warehouse.read("totals").where("id > 2"), "totals").count() == 4


def test_refresh_into_a_database_warehouse(spark, tmp_path):
    fixtures.write_sources(spark, str(tmp_path / "src"))
    parquet = JobContext.open(spark, str(tmp_path / "src"), str(tmp_path / "wh"))
    want = sorted(refresh.engagement_warehouse_refresh(parquet).collect())
    store = JdbcStore(f"jdbc:derby:memory:wh{tmp_path.name};create=true",
                      driver="org.apache.derby.jdbc.EmbeddedDriver")
    db = JobContext(spark, parquet.sources, JdbcWarehouse(spark, store))
    assert sorted(refresh.engagement_warehouse_refresh(db).collect()) == want
    assert sorted(map(tuple, store.read(spark, "mainfact").collect())) == \
        sorted(map(tuple, parquet.warehouse.read("mainfact").select(
            *store.read(spark, "mainfact").columns).collect()))
    # a rerun reads the lookups it replaces; materialising first keeps them whole
    assert sorted(refresh.engagement_warehouse_refresh(db).collect()) == want
    assert store.read(spark, "userpartner_lookup").count() == 3


def test_sources_read_from_a_database(spark, tmp_path):
    store = JdbcStore(f"jdbc:derby:memory:src{tmp_path.name};create=true",
                      driver="org.apache.derby.jdbc.EmbeddedDriver")
    for name, df in fixtures.sources(spark).items():
        store.write(df, name)
    db = JdbcSourceTables(spark, store, partitioning={"campaign": ("id", 1, 74, 3)})
    assert db.campaign.rdd.getNumPartitions() == 3
    assert dict(db.users.dtypes)["created_on"] == "timestamp_ntz"
    parquet_src = fixtures.sources(spark)
    assert sorted(map(tuple, db.campaign.collect())) == \
        sorted(map(tuple, parquet_src["campaign"].collect()))
    ctx = JobContext(spark, db, Warehouse(spark, str(tmp_path / "wh")))
    report = {r[0]: r[1:] for r in refresh.source_snapshot_ingest(ctx).collect()}
    assert report["campaign"] == (74, 74) and len(report) == 7


def test_views_for_sql_users(spark, small_dir, tmp_path):
    ctx = JobContext.open(spark, small_dir, str(tmp_path / "wh"))
    ctx.sources.register_views(prefix="src_")
    n = spark.sql("SELECT count(*) FROM src_campaign WHERE status = 'completed'").first()[0]
    assert n == ctx.sources.campaign.where(F.col("status") == "completed").count()
    refresh.lookup_tables_refresh(ctx)
    ctx.warehouse.register_views(["userpartner_lookup"])
    assert spark.sql("SELECT count(*) FROM userpartner_lookup").first()[0] == \
        ctx.lookups.user_channels.count()


def test_side_effects_of_connection_jobs(spark, small_dir, tmp_path, capsys):
    from hearken.plans import jobs
    from hearken.sources.warehouse import WAREHOUSE_CONF

    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    try:
        saved = jobs.all_call_fact(spark, small_dir)
        assert spark.catalog.tableExists("campaignFact")
        assert spark.table("campaignFact").count() == saved.count() > 0
        sample = jobs.completed_calls_sample_job(spark, small_dir)
        n_calls = read_source(spark, small_dir, "campaign").count()
        assert f"campaign rows = {n_calls}" in capsys.readouterr().out
        stored = Warehouse(spark, str(tmp_path)).read("dummy")
        assert sorted(stored.collect()) == sorted(sample.collect()) and stored.count() == 10
        jobs.call_count(spark, small_dir)
        assert f"n_calls = {n_calls}" in capsys.readouterr().out
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
