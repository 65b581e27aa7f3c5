"""Listening caps, shares and the High/Medium/Low tiers.

The cut points are parameters with the warehouse's defaults.  Comparisons are
strict, so a share exactly on a cut goes up a tier (0.05 is Low, 0.5 is High)
and paces of exactly 5 and 10 lessons a month are Medium.  A comparison with
NULL never matches, so a NULL share falls through to the top tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement tier labels, lowest first, and the share cuts between them.
ENGAGEMENT_LABELS = ("0-Very Low", "1-Low", "2-Medium", "3-High")
ENGAGEMENT_CUTS = (0.05, 0.25, 0.5)
NOT_APPLICABLE = "NA"

# Tenure buckets of the tier chart: tenure 0 -> 1, <= 2 -> 3, <= 5 -> 6, else 12.
TENURE_BUCKETS = ((0, 1), (2, 3), (5, 6))
TENURE_TOP_BUCKET = 12

# Lesson-pace tiers: lessons per elapsed month below 5 is L, above 10 is H.
PACE_LOW, PACE_HIGH = 5, 10
PACE_CHECKPOINTS = (1, 3, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capped_seconds(heard: Column | str, duration: Column | str) -> Column:
    """Seconds heard, limited to the episode's length.

    NULL listening stays NULL (``least`` would return the duration instead);
    a NULL duration leaves listening uncapped; negative values are kept.
    """
    heard, duration = _col(heard), _col(duration)
    return F.when(heard > duration, duration).otherwise(heard)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def engagement_tier(tenure: Column | str, share: Column | str,
                    cuts: Sequence[float] = ENGAGEMENT_CUTS, unknown: str | None = None) -> Column:
    """First match: negative tenure is NA, then the share against the cuts.

    A NULL share is in the highest tier, or labelled ``unknown`` if given.
    """
    tenure, share = _col(tenure), _col(share)
    if len(cuts) != len(ENGAGEMENT_LABELS) - 1:
        raise ValueError(f"need {len(ENGAGEMENT_LABELS) - 1} cuts, got {len(cuts)}")
    expr = F.when(tenure < 0, F.lit(NOT_APPLICABLE))
    if unknown is not None:
        expr = expr.when(share.isNull(), F.lit(unknown))
    for cut, label in zip(cuts, ENGAGEMENT_LABELS):
        expr = expr.when(share < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(ENGAGEMENT_LABELS[-1]))


def tenure_bucket(tenure: Column | str) -> Column:
    """Disjoint tenure bucket of the tier chart; NULL tenure lands in the top one."""
    tenure = _col(tenure)
    first_upper, first_bucket = TENURE_BUCKETS[0]
    expr = F.when(tenure == first_upper, F.lit(first_bucket))
    for upper, bucket in TENURE_BUCKETS[1:]:
        expr = expr.when(tenure <= upper, F.lit(bucket))
    return expr.otherwise(F.lit(TENURE_TOP_BUCKET)).cast("int")


def pace_tier(lessons: Column | str, months: Column | str,
              low: float = PACE_LOW, high: float = PACE_HIGH) -> Column:
    """Lesson-pace tier from lessons so far and elapsed months (true division)."""
    lessons, months = _col(lessons), _col(months)
    pace = lessons.cast("double") / months.cast("double")
    return (F.when(months <= 0, F.lit(NOT_APPLICABLE))
            .when(pace < F.lit(float(low)), F.lit("L"))
            .when(pace > F.lit(float(high)), F.lit("H"))
            .otherwise(F.lit("M")))
