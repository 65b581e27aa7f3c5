"""Hand-made source rows covering the edge cases of the warehouse.

All rows here are made up for the tests: tier boundaries, month ends,
NULLs, zero durations, orphans and a running-total tie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearken.sources.catalog import SOURCE_SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def d(s: str) -> dt.date:
    return dt.datetime.strptime(s, "%Y-%m-%d").date()


def _frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


CHANNEL = [dict(id=1, name="direct"), dict(id=2, name="ngo")]
PARTNER = [dict(id=10, channel_id=1), dict(id=20, channel_id=2),
           dict(id=30, channel_id=9)]  # channel 9 does not exist
USERS = [
    dict(id=1, partner_id=10, created_on=ts("2020-01-15 09:00:00")),
    dict(id=2, partner_id=20, created_on=ts("2019-12-31 00:00:00")),  # month's last day
    dict(id=3, partner_id=20, created_on=ts("2020-03-10 00:00:00")),
    dict(id=4, partner_id=None, created_on=ts("2020-01-01 00:00:00")),  # no partner
    dict(id=5, partner_id=30, created_on=ts("2020-01-01 00:00:00")),  # partner without channel
]
CONTENT = [dict(id=100, duration_secs=100), dict(id=101, duration_secs=60),
           dict(id=102, duration_secs=0), dict(id=103, duration_secs=None)]
PROGRAMSEQ = [dict(id=1, program_id=7, sequence_index=1), dict(id=2, program_id=7, sequence_index=2),
              dict(id=3, program_id=7, sequence_index=112), dict(id=4, program_id=8, sequence_index=1),
              dict(id=5, program_id=8, sequence_index=24)]
EXPERIENCE = [
    dict(user_id=1, program_id=7, start_date=d("2020-01-15")),
    dict(user_id=1, program_id=7, start_date=d("2020-03-01")),  # second enrolment; earliest wins
    dict(user_id=1, program_id=8, start_date=d("2020-02-01")),
    dict(user_id=2, program_id=7, start_date=d("2019-12-31")),
    dict(user_id=3, program_id=7, start_date=d("2020-03-10")),
    dict(user_id=4, program_id=7, start_date=d("2020-01-01")),
    dict(user_id=5, program_id=7, start_date=d("2020-01-01")),
]
# (user, program, content, deploy time, seconds heard)
LISTEN_RATE = [
    (1, 7, 100, "2020-01-15 08:00:00", 30),   # an hour before sign-up is still month 0
    (1, 7, 100, "2020-01-20 10:00:00", 250),  # capped to 100; collapses with the row above
    (1, 7, 100, "2020-02-14 10:00:00", 10),   # day before the anniversary
    (1, 7, 100, "2020-02-15 08:00:00", 20),   # anniversary day
    (1, 8, 101, "2020-02-10 10:00:00", 20),   # second program; month totals exactly 0.25
    (1, 7, 100, "2020-03-20 10:00:00", 5),    # exactly 0.05
    (1, 7, 100, "2020-04-20 10:00:00", 4),    # under 0.05
    (1, 7, 100, "2020-07-20 10:00:00", 50),   # exactly 0.5
    (2, 7, 100, "2019-12-31 12:00:00", 60),   # month 36 is left out of the chart
    (2, 7, 102, "2020-02-29 10:00:00", 10),   # zero duration; both dates are month ends
    (2, 7, 103, "2020-03-31 10:00:00", 10),   # NULL duration
    (2, 7, 100, "2020-04-30 10:00:00", None),  # NULL listening
    (2, 7, 100, "2021-01-31 10:00:00", 30),   # 2021 and tenure 13 are still charted
    (3, 7, 100, "2020-03-05 10:00:00", 90),   # before sign-up
    (3, 7, 100, "2020-04-05 10:00:00", 70),
    (4, 7, 100, "2020-02-01 10:00:00", 90),   # dropped: no partner
    (1, 9, 100, "2020-02-01 10:00:00", 90),   # dropped: not enrolled
    (1, 7, 999, "2020-02-01 10:00:00", 90),   # dropped: unknown content
]
# (user, program, slot, deploy time, status, seconds, copies)
CAMPAIGN = [
    (1, 7, 1, "2020-01-20 10:00:00", "completed", 60, 2),
    (1, 7, 1, "2020-02-20 10:00:00", "missed", 0, 3),       # only the all-status fact keeps these
    (1, 7, 2, "2020-03-01 10:00:00", "completed", 60, 2),   # program month 1 in calendar month 39
    (1, 7, 2, "2020-03-20 10:00:00", "completed", 60, 1),   # program month 2, same calendar month
    (1, 7, 2, "2020-04-20 10:00:00", "completed", 60, 25),  # pace exactly 10
    (1, 7, 3, "2020-07-20 10:00:00", "completed", 60, 31),  # pace 61/6
    (2, 7, 1, "2020-02-29 10:00:00", "completed", 60, 4),
    (3, 7, 1, "2020-03-05 10:00:00", "completed", 60, 1),   # before the start; still counts
    (3, 7, 2, "2020-04-10 10:00:00", "completed", 60, 4),   # pace exactly 5
    (4, 7, 1, "2020-02-01 10:00:00", "completed", 60, 1),   # no partner: dropped from the facts
]


def sources(spark: SparkSession) -> dict[str, DataFrame]:
    calls = []
    next_id = 1
    for user, program, slot, when, status, secs, copies in CAMPAIGN:
        for _ in range(copies):
            calls.append(dict(id=next_id, user_id=user, program_id=program, programseq_id=slot,
                              content_id=100, deploy_datetime=ts(when), status=status,
                              listen_secs=secs, updated_on=ts(when)))
            next_id += 1
    return {
        "channel": _frame(spark, "channel", CHANNEL),
        "partner": _frame(spark, "partner", PARTNER),
        "users": _frame(spark, "users", USERS),
        "content": _frame(spark, "content", CONTENT),
        "programseq": _frame(spark, "programseq", PROGRAMSEQ),
        "experience": _frame(spark, "experience", EXPERIENCE),
        "campaign": _frame(spark, "campaign", calls),
    }


def listen_rate(spark: SparkSession, content: DataFrame) -> DataFrame:
    rows = [(u, p, c, ts(t), s) for u, p, c, t, s in LISTEN_RATE]
    lr = spark.createDataFrame(rows, "user_id bigint, program_id bigint, content_id bigint, "
                                     "deploy_datetime timestamp_ntz, listen_secs_corrected int")
    return lr.join(content.selectExpr("id AS content_id", "duration_secs"), "content_id").select(
        "user_id", "program_id", "content_id", "deploy_datetime", "listen_secs_corrected",
        "duration_secs")


def write_sources(spark: SparkSession, root: str) -> None:
    """Writes the hand-made sources as Parquet tables under ``root``."""
    for name, df in sources(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
