"""Opponent reports: head-to-head scoring means and point-in-time defensive records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from courtline.functions.conditions import coalesce_zero
from courtline.functions.form import mean_with_min_count
from courtline.functions.sides import opponent_column
from courtline.operators.dealing import NOOP_PARTITIONER, Partitioner
from courtline.reports.results import has_valid_result, unpivot_games_by_team
from courtline.sources.scratch import materialize
from courtline.sources.tables import (
    join_appearances,
    read_appearances,
    read_tables,
    build_stats_salter,
)


def compute_scoring_by_opponent(
    appearances: DataFrame, partitioner: Partitioner = NOOP_PARTITIONER
) -> DataFrame:
    """Compare each player's mean points per opponent with their overall mean, ignoring null points.

    Games with an unknown opponent produce no row but count towards the overall mean. The window for
    that mean covers one row per opponent, regardless of how many appearances a player has.
    """
    matchup_totals = partitioner.totals(
        appearances.filter(col("points").isNotNull()).withColumn(
            "opponent_id", opponent_column("team_id")
        ),
        "player_id",
        ["opponent_id"],
        sums={"games_played": lit(1), "points": col("points")},
        maxima={"best_points": col("points"), "last_date": col("game_date")},
    )
    player_window = Window.partitionBy("player_id")
    overall_avg = F.sum("points").over(player_window) / F.sum("games_played").over(
        player_window
    )
    matchup_avg = col("points") / col("games_played")
    return (
        materialize(matchup_totals.withColumn("overall_avg", overall_avg))
        .filter(col("opponent_id").isNotNull())
        .select(
            "player_id",
            "opponent_id",
            "games_played",
            matchup_avg.alias("avg_points"),
            "best_points",
            "last_date",
            "overall_avg",
            (matchup_avg - col("overall_avg")).alias("diff"),
        )
    )


def with_defense_records(games: DataFrame) -> DataFrame:
    """Add both teams' ``<side>_results`` and ``<side>_allowed_avg``, computed from strictly earlier dates.

    The window covers one row per team and date, so its size is bounded by the number of dates.
    Adding the records to games lets appearances get them through their existing join to games.
    """
    daily_totals = (
        unpivot_games_by_team(games)
        .filter(col("team_id").isNotNull())
        .groupBy("team_id", "game_date")
        .agg(
            count_if(has_valid_result()).alias("results"),
            F.sum(when(has_valid_result(), col("allowed"))).alias("allowed"),
        )
    )
    prior_window = (
        Window.partitionBy("team_id")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_result_count = F.sum("results").over(prior_window)
    defense_records = daily_totals.select(
        "team_id",
        "game_date",
        prior_result_count,
        mean_with_min_count(F.sum("allowed").over(prior_window), prior_result_count),
    )
    for side in ("home", "away"):
        side_records = defense_records.toDF(
            f"{side}_team_id", "game_date", f"{side}_results", f"{side}_allowed_avg"
        )
        # Force a sort-merge join: based on the games' compressed size, Spark would broadcast the
        # records, which have twice as many rows.
        games = games.join(
            side_records.hint("merge"), [f"{side}_team_id", "game_date"], "left"
        )
    return games


def read_appearances_with_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read appearances with ``opponent_id``, ``opponent_games`` and ``opponent_allowed_avg``."""
    stats, players, games = read_tables(
        spark, data_dir, "player_game_stats", "players", "games"
    )
    return join_appearances(
        stats, players, materialize(with_defense_records(games))
    ).withColumns(
        {
            "opponent_id": opponent_column("team_id"),
            "opponent_games": coalesce_zero(opponent_column("results")),
            "opponent_allowed_avg": opponent_column("allowed_avg"),
        }
    )


def player_vs_opponent(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Report each player's scoring against each opponent relative to their overall mean."""
    return compute_scoring_by_opponent(
        read_appearances(spark, data_dir, season), build_stats_salter(spark, data_dir)
    )


def opponent_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the opponent's mean points allowed before the date of each appearance."""
    return read_appearances_with_defense(spark, data_dir).select(
        "stat_id",
        "player_id",
        "game_date",
        "opponent_id",
        "opponent_games",
        "opponent_allowed_avg",
    )
