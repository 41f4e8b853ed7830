"""Classify appearances as home or away, based on the single team stored for each player."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_home_team() -> Column:
    return col("team_id") == col("home_team_id")


def is_away_team() -> Column:
    return col("team_id") == col("away_team_id")


def side_name() -> Column:
    return (
        when(is_home_team(), "home").when(is_away_team(), "away").otherwise("neither")
    )


def opponent_column(suffix: str) -> Column:
    """Return the opponent's ``away_<suffix>`` or ``home_<suffix>``, or null if the team matches neither side."""
    return when(is_home_team(), col(f"away_{suffix}")).when(
        is_away_team(), col(f"home_{suffix}")
    )
