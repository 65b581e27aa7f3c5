"""Approximate reports for cheap, frequent refreshes.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and never hold a group's users in one place; quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``).  Group keys and
plain counts stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearken.functions.calendar import month_index
from hearken.operators.lessons import COMPLETED
from hearken.operators.listening import charted_tiers

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay well within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000


def _estimate(col: str, rsd: float = DISTINCT_RSD):
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_tier_counts(tiers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The tier chart with estimated distinct users per cell."""
    return (charted_tiers(tiers).groupBy("months_up_to", "hml")
            .agg(_estimate("user_id", rsd).alias("user_count_est")))


def approx_active_listeners(campaign: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users with a completed call, and exact calls, per month."""
    return (campaign.where((F.col("status") == COMPLETED)
                           & F.col("deploy_datetime").isNotNull())
            .groupBy(month_index("deploy_datetime").alias("deploymonth_abs"))
            .agg(_estimate("user_id", rsd).alias("active_users_est"),
                 F.count(F.lit(1)).alias("completed_calls")))


def approx_content_reach(listen_rate: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and exact sends per episode."""
    return (listen_rate.groupBy("content_id")
            .agg(_estimate("user_id", rsd).alias("users_est"),
                 F.count(F.lit(1)).alias("sends")))


def listen_share_quantiles(tiers: DataFrame, quantiles: Sequence[float] = (0.5, 0.9),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of monthly listening shares."""
    vals = tiers.where(F.col("consume_frac").isNotNull() & F.col("deploymonth_abs").isNotNull())
    q = F.percentile_approx("consume_frac", list(quantiles), accuracy)
    out = vals.groupBy("deploymonth_abs").agg(F.count(F.lit(1)).alias("n_values"),
                                              q.alias("q"))
    return out.select("deploymonth_abs", "n_values", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))
