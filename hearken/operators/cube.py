"""Listening by channel, partner, program, episode and month from one stored table.

Seconds add up over any choice of dimensions, distinct users don't.  So each cell keeps a
sketch of its users, and sketches unite to an estimate for any slice without the calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.functions.tiers import safe_ratio
from hearken.operators.sqlparts import ENGAGEMENT_CTES, ratio_sql

DIMENSIONS = ("channel_id", "partner_id", "program_id", "content_id", "deploymonth_abs")
SKETCH_SIZE = 13  # log2 of its slots: a standard error of about 1.2%


def engagement_cells(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Seconds heard and sent and a sketch of the users, per combination of all dimensions."""
    partners = users.select(F.col("id").alias("user_id"), "partner_id")
    return (fact.join(partners, "user_id").groupBy(*DIMENSIONS)
            .agg(F.sum("listen_secs_capped").alias("listen_secs_capped"), F.sum("duration_sec").alias("duration_secs"),
                 F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def slices(cells: DataFrame, choices: Iterable[Sequence[str]]) -> DataFrame:
    """The cells summed up by each choice of dimensions; the others are NULL.

    ``slice`` names the choice, 'all' if it is empty.  ``users_est`` estimates distinct users.
    """
    chosen = [F.struct(F.lit(",".join(choice) or "all").alias("slice"),
                       *[(F.col(d) if d in choice else F.lit(None).cast(cells.schema[d].dataType)).alias(d) for d in DIMENSIONS])
              for choice in choices]
    sums = ["listen_secs_capped", "duration_secs"]
    return (cells.select(F.explode(F.array(*chosen)).alias("at"), *sums, "users").select("at.*", *sums, "users")
            .groupBy("slice", *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums], F.hll_union_agg("users").alias("users"))
            .select("slice", *DIMENSIONS, *sums, safe_ratio(*sums).alias("consume_frac"),
                    F.hll_sketch_estimate("users").cast("double").alias("users_est")))


def up_to_two() -> list[tuple[str, ...]]:
    """Every choice of none, one or two dimensions."""
    return [choice for n in range(3) for choice in combinations(DIMENSIONS, n)]


# The same slices with exact numbers of users.
ENGAGEMENT_SLICES_SQL = "\nUNION ALL ".join(f"""
SELECT '{','.join(choice) or 'all'}' AS slice,
       {', '.join(d if d in choice else f'NULL AS {d}' for d in DIMENSIONS)},
       CAST(sum(listen_secs_capped) AS BIGINT) AS listen_secs_capped, CAST(sum(duration_sec) AS BIGINT) AS duration_secs,
       {ratio_sql('sum(listen_secs_capped)', 'sum(duration_sec)')} AS consume_frac, count(DISTINCT user_id) AS users
FROM fact GROUP BY ALL HAVING count(*) > 0""" for choice in up_to_two())
ENGAGEMENT_SLICES_SQL = (ENGAGEMENT_CTES.rstrip() + """,
fact AS (SELECT f.*, u.partner_id FROM listening_fact f JOIN users u ON u.id = f.user_id)
""" + ENGAGEMENT_SLICES_SQL)
