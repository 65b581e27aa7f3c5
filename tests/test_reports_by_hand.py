"""Reports on a few hand-made rows, with results worked out by hand.

All rows are made up for the tests.
"""

from pyspark.sql import functions as F

from hearken.operators import cube, references, silence
from hearken.operators import dimensions as dims
from hearken.operators import listening as lg
from hearken.operators import reports as rp
from tests import fixtures
from tests.fixtures import d, ts


def listed(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# user, program, months in, seconds heard, seconds sent, episode, channel, calendar month
FACT = [
    (1, 7, 3, 60, 100, 100, 1, 40), (1, 8, 3, 10, 100, 101, 1, 40),  # 70 of 200 across programs: not high
    (2, 7, 3, 51, 100, 100, 2, 40),                                  # high
    (3, 7, 3, 50, 100, 100, 2, 41),                                  # exactly half: not high
    (4, 7, 3, 90, 0, 102, 2, 41),                                    # nothing sent: unknown, not high
    (5, 7, 3, 99, 100, 100, 1, 41),                                  # signed up in 2019
    (6, 7, 2, 99, 100, 100, 1, None),                                # another program month
]
FACT_SCHEMA = ("user_id long, program_id long, ab_months_in int, listen_secs_capped int, duration_sec int, "
               "content_id long, channel_id long, deploymonth_abs int")
USERS = [(u, 10 * (u % 2), ts(f"{2019 if u == 5 else 2020}-06-01 00:00:00")) for u in range(1, 8)]
USER_SCHEMA = "id long, partner_id long, created_on timestamp_ntz"


def test_share_of_a_cohort_that_heard_more_than_half(spark):
    fact, users = spark.createDataFrame(FACT, FACT_SCHEMA), spark.createDataFrame(USERS, USER_SCHEMA)
    assert listed(rp.cohort_high_share(fact, users)) == [(4, 1, 25.0)]
    assert listed(rp.cohort_high_share(fact, users, year=2018)) == [(0, 0, None)]
    assert listed(rp.cohort_high_share(fact, users, year=2019)) == [(1, 1, 100.0)]


def test_users_who_completed_more_than_half_of_their_calls(spark):
    start, sent = d("2020-01-31"), {1: "ccm", 2: "cm", 3: "cq", 4: "m"}
    rows = [(user, 7, start, ts("2020-02-10 10:00:00"), {"c": "completed", "m": "missed", "q": "queued"}[s])
            for user, all_sent in sent.items() for s in all_sent]
    rows += [(4, 7, start, ts(f"{day} 10:00:00"), "completed") for day in ("2020-01-30", "2020-04-30", "2020-05-31")]
    calls = spark.createDataFrame(rows, "user_id long, program_id long, prog_start date, deploy_datetime timestamp_ntz, status string")
    # User 4: a missed call and one on 30 April, the last day of the third month; the others are outside.
    assert listed(rp.scheduled_completion(calls)) == [(4, 2)]


def test_engagement_by_any_dimensions(spark):
    fact = spark.createDataFrame(FACT, FACT_SCHEMA)
    assert listed(rp.engagement_by(fact, ["channel_id"])) == [(1, 268, 400, 0.67, 3), (2, 191, 200, 0.955, 3)]
    assert listed(rp.engagement_by(fact, ["content_id", "deploymonth_abs"])) == [
        (100, 40, 111, 200, 0.555, 2), (100, 41, 149, 200, 0.745, 2), (100, None, 99, 100, 0.99, 1),
        (101, 40, 10, 100, 0.1, 1), (102, 41, 90, 0, None, 1)]


def test_cells_answer_slices_by_more_dimensions(spark):
    fact, users = spark.createDataFrame(FACT, FACT_SCHEMA), spark.createDataFrame(USERS, USER_SCHEMA)
    cells = cube.engagement_cells(fact, users)
    assert listed(cube.slices(cells, [()])) == [("all", None, None, None, None, None, 459, 600, 0.765, 6.0)]
    three = cube.slices(cells, [("channel_id", "partner_id", "program_id")])
    assert listed(three.drop("slice", "content_id", "deploymonth_abs", "consume_frac")) == [
        (1, 0, 7, 99, 100, 1.0), (1, 10, 7, 159, 200, 2.0), (1, 10, 8, 10, 100, 1.0), (2, 0, 7, 141, 100, 2.0),
        (2, 10, 7, 50, 100, 1.0)]


def test_programs_of_each_user(spark):
    starts = dims.program_starts(fixtures.sources(spark)["experience"])
    assert listed(dims.programs_per_user(starts)) == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)]


def test_calls_that_count_as_listening(spark):
    calls = [(1, 100, "completed", 30), (1, 100, "completed", 30), (1, 100, "missed", None), (1, 103, "completed", 5),
             (1, 100, "Completed", 30), (1, 100, "busy", 30), (1, 999, "completed", 30), (1, None, "completed", 30)]
    calls = spark.createDataFrame([(u, 7, c, ts("2020-01-01 10:00:00"), s, secs) for u, c, s, secs in calls],
                                  "user_id long, program_id long, content_id long, deploy_datetime timestamp_ntz, "
                                  "status string, listen_secs int")
    view = lg.listen_rate_view(calls, fixtures.sources(spark)["content"])
    assert view.columns == list(lg.LISTEN_RATE_COLUMNS)
    assert listed(view.select("content_id", "listen_secs_corrected", "duration_secs")) == [
        (100, 30, 100), (100, 30, 100), (100, None, 100), (103, 5, None)]


def test_calls_after_the_last_completed_one(spark):
    hour = lambda h: ts(f"2020-01-01 {h:02}:00:00")
    calls = [(1, 1, "completed"), (1, 3, "completed"), (1, 2, "busy"), (1, 3, "missed"), (1, 5, "missed"), (1, 4, "busy"),
             (2, 2, "missed"), (2, 1, "busy"), (3, 1, "missed"), (3, 2, "completed")]
    calls = spark.createDataFrame([(u, 7, hour(h), s) for u, h, s in calls],
                                  "user_id long, program_id long, attempted_timestamp timestamp_ntz, status string")
    for hot_rows in (2_000_000, 2):
        assert listed(silence.calls_since_last_completed(calls, hot_rows)) == [
            (1, 7, hour(3), 2, hour(4)), (2, 7, None, 2, hour(1)), (3, 7, hour(2), 0, None)]


def test_every_reference_is_checked(spark):
    ids = lambda *columns: spark.createDataFrame([(1, *[k for _ in columns]) for k in (1, 1, 5, 5, 6, None)],
                                                 ", ".join(f"{c} long" for c in ("id", *columns)))
    columns = {}
    for table, column, target in references.REFERENCES:
        columns.setdefault(table, []).append(column)
        columns.setdefault(target, [])
    found = references.source_key_audit({table: ids(*own) for table, own in columns.items()})
    assert listed(found) == sorted((f"{t}.{c}", 6, 1, 3, 2) for t, c, _ in references.REFERENCES)
    empty = references.source_key_audit({table: ids(*own).where(F.lit(False)) for table, own in columns.items()})
    assert listed(empty) == sorted((f"{t}.{c}", 0, 0, 0, 0) for t, c, _ in references.REFERENCES)
