"""Calls and enrolments that arrive in any order end in the same two tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hearken.operators.merge import latest_versions
from hearken.plans.enrolled import ENROLLED_CALLS_SQL, EnrolledCalls
from hearken.sources.catalog import read_source
from hearken.sources.warehouse import Warehouse
from hearken.streaming import jobs as sj

CALL = "id long, user_id long, program_id long, deploy_datetime timestamp_ntz, status string, updated_on timestamp_ntz"
ENROLMENT = "user_id long, program_id long, start_date date"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(month, day, hour=0):
    return dt.datetime(2019, month, day, hour)


def test_a_call_waits_for_its_enrolment(spark, tmp_path):
    store = EnrolledCalls(Warehouse(spark, str(tmp_path)))

    def arrive(calls=(), enrolments=()):
        batch = spark.createDataFrame(list(calls), CALL), spark.createDataFrame(list(enrolments), ENROLMENT)
        for _ in range(2):  # a micro-batch that is repeated changes nothing
            store.merge(*batch)
            store.publish()
        return ({r.id: (r.status, r.prog_start, r.ab_months_in) for r in store.enrolled().collect()},
                {r.id for r in store.waiting().collect()})

    first = (1, 10, 5, at(3, 10), "missed", at(3, 10))
    assert arrive([first, (2, 11, 5, None, "queued", at(3, 11)), (3, None, 5, at(3, 1), "missed", at(3, 1))]) == (
        {}, {1, 2, 3})
    # An enrolment without a date releases its calls, and a date that comes later is filled in.
    assert arrive(enrolments=[(10, 5, None), (99, 5, dt.date(2019, 1, 1))]) == ({1: ("missed", None, None)}, {2, 3})
    assert arrive(enrolments=[(10, 5, dt.date(2019, 2, 11))]) == ({1: ("missed", dt.date(2019, 2, 11), 0)}, {2, 3})
    # A later date changes nothing, an earlier one does; the call and its enrolment may come together.
    earlier = dt.date(2019, 1, 10)
    assert arrive([(4, 12, 5, at(4, 1), "completed", at(4, 1))],
                  [(10, 5, dt.date(2019, 3, 1)), (10, 5, earlier), (12, 5, dt.date(2019, 4, 2))]) == (
        {1: ("missed", earlier, 2), 4: ("completed", dt.date(2019, 4, 2), -1)}, {2, 3})
    # A new version counts and an old one that comes late doesn't, also where it names another user.
    assert arrive([(1, 10, 5, at(3, 10), "completed", at(3, 12)), (4, 13, 5, at(4, 1), "missed", at(4, 3)), first]) == (
        {1: ("completed", earlier, 2)}, {2, 3, 4})


@pytest.mark.parametrize("ahead", ["campaign", "experience"])
def test_streams_may_run_ahead_of_each_other(spark, small_dir, tmp_path, ahead):
    sources = {table: str(tmp_path / table) for table in ("campaign", "experience")}

    def land(table, part):
        read_source(spark, small_dir, table).where(part).coalesce(2).write.mode("append").parquet(sources[table])

    run = sj.StreamRun(spark, sources["campaign"], str(tmp_path / "checkpoint"),
                       Warehouse(spark, str(tmp_path / "sink")), max_files_per_trigger=1)
    behind = "experience" if ahead == "campaign" else "campaign"
    land(ahead, "true")
    land(behind, "id % 3 = 0")
    sj.match_enrolments(run, sources["experience"])
    land(behind, "id % 3 > 0")
    store = sj.match_enrolments(run, sources["experience"])
    got = rows(store.enrolled())
    database = duckdb.connect()
    for table in sources:
        path = os.path.join(small_dir, f"{table}.parquet")
        database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    assert got and got == sorted(database.execute(ENROLLED_CALLS_SQL).fetchall(), key=repr)
    current = latest_versions(read_source(spark, small_dir, "campaign")).select(*EnrolledCalls.CALL_COLUMNS)
    ids = [r[0] for r in got]
    assert rows(store.waiting()) == rows(current.where(~F.col("id").isin(ids)))
    assert rows(sj.match_enrolments(run, sources["experience"]).enrolled()) == got  # nothing new
