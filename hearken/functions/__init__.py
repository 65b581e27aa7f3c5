"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from hearken.functions.calendar import elapsed_months, month_index
from hearken.functions.tiers import (
    capped_seconds,
    engagement_tier,
    pace_tier,
    safe_ratio,
    tenure_bucket,
)

__all__ = [
    "capped_seconds",
    "elapsed_months",
    "engagement_tier",
    "month_index",
    "pace_tier",
    "safe_ratio",
    "tenure_bucket",
]
