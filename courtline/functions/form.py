"""Thresholds and expressions for classifying player form as hot, cold or neutral."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from courtline.functions.ratios import Ratio

# Recent form covers ten appearances, and is hot or cold when more than two points from the overall mean.
# A historical mean needs at least three values before it can be used as an over/under line.
RECENT_GAMES = 10
FORM_THRESHOLD = 2
MIN_HISTORY = 3

HOT, COLD, NEUTRAL = "HOT", "COLD", "NEUTRAL"


def form_status(mean_diff: Ratio, threshold: int = FORM_THRESHOLD) -> Column:
    """Classify recent mean minus overall mean. A difference that is null or exactly at the threshold is neutral."""
    return (
        when(mean_diff > threshold, HOT)
        .when(mean_diff < -threshold, COLD)
        .otherwise(NEUTRAL)
    )


def mean_with_min_count(
    total: Column, count: Column, min_count: int = MIN_HISTORY
) -> Column:
    """Return the mean, or null if there are fewer than ``min_count`` values."""
    return when(count >= min_count, total / count)
