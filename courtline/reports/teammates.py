"""Effect of teammate absences on player scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    struct,
    when,
)

from courtline.functions.parsing import count_or_zero
from courtline.operators.dealing import Partitioner
from courtline.reports.box_lines import join_lines_to_game_list
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_tables

MIN_GAMES_PER_SPLIT = 3

_TEAM_PLAYER_KEY = ["team_id", "player_id"]


def compute_absence_effects(
    player_lines: DataFrame, game_list: DataFrame, min_games: int = MIN_GAMES_PER_SPLIT
) -> DataFrame:
    """Compare each player's mean points with and without each teammate.

    Each split requires ``min_games`` games, which must be at least 1. A teammate's tenure runs from
    their first to their last box score line for the team. Players are paired only within a box
    score, and only if they have enough games to qualify. The "without" totals are derived by
    subtracting shared games from the player's totals during the teammate's tenure. Lines are
    partitioned by team, so the exploded pairs are aggregated locally without a shuffle.
    """
    dated_lines = join_lines_to_game_list(player_lines, game_list, "pts").dropna(
        subset=["game_date"]
    )
    lines = materialize(
        dated_lines.select(
            "game_id",
            *_TEAM_PLAYER_KEY,
            "game_date",
            count_or_zero(col("pts")).alias("points"),
        )
    )
    partitioner = Partitioner.of(lines)
    lines_by_team = partitioner.deal(lines, "team_id")
    player_daily_totals = (
        lines_by_team.groupBy(*_TEAM_PLAYER_KEY, "game_date")
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
        .groupBy(*_TEAM_PLAYER_KEY)
        .agg(collect_list(struct("game_date", "games", "points")).alias("days"))
    )
    tenure_window = Window.partitionBy(*_TEAM_PLAYER_KEY)
    tenure_aggregates = {
        "games": count("*"),
        "joined": F.min("game_date"),
        "left": F.max("game_date"),
    }
    player_struct = when(col("games") >= 2 * min_games, struct("player_id", "points"))
    teammate_struct = struct(col("player_id").alias("teammate_id"), "joined", "left")
    pair_totals = (
        lines_by_team.withColumns(
            {name: expr.over(tenure_window) for name, expr in tenure_aggregates.items()}
        )
        .filter(col("games") >= min_games)
        .groupBy("team_id", "game_id")
        .agg(
            collect_list(player_struct).alias("players"),
            collect_list(teammate_struct).alias("teammates"),
        )
        .select("team_id", "teammates", inline("players"))
        .select(*_TEAM_PLAYER_KEY, "points", inline("teammates"))
        .filter(col("player_id") != col("teammate_id"))
        .groupBy(*_TEAM_PLAYER_KEY, "teammate_id", "joined", "left")
        .agg(count("*").alias("games_with"), F.sum("points").alias("points_with"))
        .filter(col("games_with") >= min_games)
    )

    def sum_without_teammate(measure: str) -> Column:
        tenure_days = F.filter(
            "days", lambda day: day.game_date.between(col("joined"), col("left"))
        )
        return aggregate(
            tenure_days, -col(f"{measure}_with"), lambda acc, day: acc + day[measure]
        )

    mean_with, mean_without = (
        col(f"points_{split}") / col(f"games_{split}") for split in ("with", "without")
    )
    return (
        partitioner.deal(pair_totals, *_TEAM_PLAYER_KEY)
        .join(
            partitioner.deal(player_daily_totals, *_TEAM_PLAYER_KEY).hint("merge"),
            _TEAM_PLAYER_KEY,
        )
        .withColumns(
            {
                "games_without": sum_without_teammate("games"),
                "points_without": sum_without_teammate("points"),
            }
        )
        .filter(col("games_without") >= min_games)
        .select(
            *_TEAM_PLAYER_KEY,
            "teammate_id",
            "games_with",
            "games_without",
            mean_with.alias("avg_points_with"),
            mean_without.alias("avg_points_without"),
            (mean_without - mean_with).alias("diff"),
        )
    )


def teammate_absence_effect(
    spark: SparkSession, data_dir: str, *, min_games: int = MIN_GAMES_PER_SPLIT
) -> DataFrame:
    """Report how each player's scoring changes when a teammate misses the game."""
    return compute_absence_effects(
        *read_tables(spark, data_dir, "player_line_feed", "game_feed"), min_games
    )
