"""Helpers for validating game results and unpivoting games to one row per team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def has_two_teams() -> Column:
    return col("home_team_id") != col("away_team_id")


def has_valid_result() -> Column:
    """Return a predicate for games with two distinct teams and non-null scores for both."""
    return (
        has_two_teams() & col("home_score").isNotNull() & col("away_score").isNotNull()
    )


def unpivot_games_by_team(games: DataFrame) -> DataFrame:
    """Return one row per game and team, adding ``team_id``, ``opponent_id``, ``at_home``, ``scored`` and ``allowed``."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            lit(side == "home").alias("at_home"),
            col(f"{side}_score").alias("scored"),
            col(f"{opponent_side}_score").alias("allowed"),
        )

    return games.select(
        "*",
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )
