"""Ratings adjusted for strength of schedule, and the connected components within which they are comparable.

Games and appearances are pre-aggregated to one row per matchup, so each solver iteration reads only
that table, regardless of the number of games. It is partitioned once by each join key, so the joins
in an iteration move only the current estimates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log

from courtline.functions.sides import opponent_column
from courtline.operators.components import connected_components
from courtline.operators.dealing import NOOP_PARTITIONER, Partitioner
from courtline.operators.fixed_point import solve_fixed_point
from courtline.operators.joins import (
    join_summary,
    cache_partitioned,
    with_group_aggregates,
)
from courtline.reports.results import (
    has_two_teams,
    has_valid_result,
    unpivot_games_by_team,
)
from courtline.sources.scratch import materialize, materialize_with_metrics
from courtline.sources.tables import read_appearances, read_table, build_stats_salter


def fit_team_ratings(games: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """Model each score as the season mean plus the team's offense effect plus the opponent's defense effect.

    This is ridge regression with L2 penalty ``shrinkage``, equivalent to giving every team that
    many extra games with an average result. A lower defense rating is better.
    """
    pairs = (
        unpivot_games_by_team(
            games.filter(has_valid_result() & col("season").isNotNull())
        )
        .groupBy("season", "team_id", "opponent_id")
        .agg(
            count("*").alias("games"),
            F.sum("scored").alias("scored"),
            F.sum("allowed").alias("allowed"),
        )
    )
    with_mean = with_group_aggregates(
        pairs, ["season"], mean=F.sum("scored") / F.sum("games")
    )
    pairs, metrics = materialize_with_metrics(with_mean, rows=count("*"))
    team_key = ["season", "team_id"]
    teams = pairs.select(*team_key).distinct()
    team_count = teams.count()
    expected_points = col("games") * (col("mean") + col("value"))
    effects = {
        points_column: (
            F.sum(col(points_column) - expected_points) / (F.sum("games") + shrinkage)
        ).alias("value")
        for points_column in ("scored", "allowed")
    }

    def solve_effects(
        matchups: DataFrame,
        fixed_effects: DataFrame,
        points_column: str,
        *extra_aggs: Column,
    ) -> DataFrame:
        """Solve for each team's offense or defense effect, holding its opponents' opposite effects fixed."""
        opponent_effects = fixed_effects.withColumnRenamed("team_id", "opponent_id")
        joined = join_summary(
            matchups, opponent_effects, ["season", "opponent_id"], team_count
        )
        return joined.groupBy(*team_key).agg(effects[points_column], *extra_aggs)

    with cache_partitioned(
        pairs, ["season", "opponent_id"], metrics["rows"]
    ) as by_opponent:
        defense = solve_fixed_point(
            teams,
            lambda estimate: solve_effects(
                by_opponent, solve_effects(by_opponent, estimate, "scored"), "allowed"
            ),
        )
    return (
        solve_effects(
            pairs,
            defense,
            "scored",
            F.sum("games").alias("games_played"),
            F.max("mean").alias("mean"),
        )
        .join(defense.withColumnRenamed("value", "defense"), team_key)
        .select(
            *team_key,
            "games_played",
            (col("mean") + col("value")).alias("offense_rating"),
            (col("mean") + col("defense")).alias("defense_rating"),
        )
    )


def fit_adjusted_scoring(
    appearances: DataFrame,
    prior_points: float = 1000.0,
    dealer: Partitioner = NOOP_PARTITIONER,
) -> DataFrame:
    """Model points as the player's ``adjusted_avg`` times an opponent factor, ``ease``.

    The factor is points allowed divided by the expected points of the players faced, smoothed by adding
    ``prior_points`` to both so that opponents with few games stay near 1. It is solved in log space
    to keep it positive. Only appearances with a known opponent and non-negative points are used.
    """
    with_opponent = appearances.withColumn("opponent_id", opponent_column("team_id"))
    valid_appearances = with_opponent.filter(
        col("opponent_id").isNotNull() & (col("points") >= 0)
    )
    sums = {"games": lit(1), "points": col("points")}
    pairs, metrics = materialize_with_metrics(
        dealer.totals(valid_appearances, "player_id", ["opponent_id"], sums),
        rows=count("*"),
    )
    points = F.sum("points")
    games = F.sum("games")
    opponent_factor = exp("value").alias("ease")
    adjusted_avg = (points / F.sum(col("games") * col("ease"))).alias("adjusted_avg")
    expected_points = F.sum(col("games") * col("adjusted_avg"))
    next_log_factor = log(
        (prior_points + points) / (prior_points + expected_points)
    ).alias("value")

    def estimate_player_averages(
        matchups: DataFrame, log_factors: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        joined = join_summary(
            matchups,
            log_factors.select("opponent_id", opponent_factor),
            ["opponent_id"],
            opponent_count,
        )
        return joined.groupBy("player_id").agg(*extra_aggs, adjusted_avg)

    def estimate_log_factors(
        matchups: DataFrame, player_averages: DataFrame
    ) -> DataFrame:
        return (
            join_summary(matchups, player_averages, ["player_id"], player_count)
            .groupBy("opponent_id")
            .agg(next_log_factor)
        )

    with (
        cache_partitioned(pairs, ["opponent_id"], metrics["rows"]) as by_opponent,
        cache_partitioned(pairs, ["player_id"], metrics["rows"]) as by_player,
    ):
        opponent_ids = by_opponent.select("opponent_id").distinct()
        player_count = by_player.select("player_id").distinct().count()
        opponent_count = opponent_ids.count()
        solution = solve_fixed_point(
            opponent_ids,
            lambda estimate: estimate_log_factors(
                by_player, estimate_player_averages(by_opponent, estimate)
            ),
        )
    # The factors' common scale converges slowest, so normalize it: the two update rules imply a mean of 1.
    log_mean_factor = solution.agg(log(avg(exp("value")))).scalar()
    normalized = solution.withColumn("value", col("value") - log_mean_factor)
    partitioned_pairs = dealer.deal(pairs, "player_id")
    return estimate_player_averages(
        partitioned_pairs,
        normalized,
        games.alias("games_played"),
        (points / games).alias("raw_avg"),
    )


def find_connected_teams(games: DataFrame) -> DataFrame:
    """Find the connected components of each season's schedule graph, labeled by their lowest team id."""
    edges = materialize(
        unpivot_games_by_team(games.filter(has_two_teams() & col("season").isNotNull()))
        .groupBy(
            "season", col("team_id").alias("node"), col("opponent_id").alias("other")
        )
        .agg(count_if("at_home").alias("hosted"))
    )
    home_game_counts = edges.groupBy("season", "node").agg(
        F.sum("hosted").alias("hosted")
    )
    teams = materialize(
        connected_components(edges, ["season"]).join(
            home_game_counts, ["season", "node"]
        )
    )
    component_aggs = {
        "group_id": F.min("node"),
        "group_teams": count("*"),
        "group_games": F.sum("hosted"),
    }
    return with_group_aggregates(
        teams, ["season", "component"], **component_aggs
    ).select("season", col("node").alias("team_id"), *component_aggs)


def adjusted_team_ratings(
    spark: SparkSession, data_dir: str, *, shrinkage: float = 10.0
) -> DataFrame:
    """Return each team's opponent-adjusted offense and defense ratings per season."""
    return fit_team_ratings(read_table(spark, data_dir, "games"), shrinkage)


def opponent_adjusted_scoring(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Estimate each player's points per game against an average defense."""
    return fit_adjusted_scoring(
        read_appearances(spark, data_dir, season),
        dealer=build_stats_salter(spark, data_dir),
    )


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule's connected components. Ratings are comparable only within a component."""
    return find_connected_teams(read_table(spark, data_dir, "games"))
