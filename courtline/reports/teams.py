"""Team reports: standings, recent form and the effect of rest on results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, least, lit, when

from courtline.functions.form import RECENT_GAMES
from courtline.functions.ratios import Ratio
from courtline.operators.picks import first_per_key, top_n_per_group
from courtline.operators.series import SeriesSpec, scan, with_cumulative_counts
from courtline.reports.history import days_since_previous
from courtline.reports.results import has_valid_result, unpivot_games_by_team
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_table, read_tables

TEAM_GAME_SERIES = SeriesSpec(
    per="team_id", order=("game_date", "game_id"), sample_on=("game_id",)
)
FORM_STATS = ("points", "turnovers", "field_goal_pct", "three_point_pct")
FULL_REST_DAYS = 3


def compute_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate results by season and team, and rank by win percentage; tied teams share a rank."""
    is_win = col("scored") > col("allowed")
    aggregates = {
        "wins": count_if(is_win),
        "losses": count_if(col("scored") < col("allowed")),
        "draws": count_if(col("scored") == col("allowed")),
        "home_wins": count_if(is_win & col("at_home")),
        "points_for": F.sum("scored"),
        "points_against": F.sum("allowed"),
    }
    win_rate = Ratio.of("wins", "played")
    team_records = materialize(
        unpivot_games_by_team(
            games.filter(has_valid_result() & col("season").isNotNull())
        )
        .groupBy("season", "team_id")
        .agg(
            count("*").alias("played"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .withColumn("merit", win_rate.sort_key())
    )
    return (
        with_cumulative_counts(team_records, "season", "merit")
        .join(teams, "team_id", "left")
        .select(
            "season",
            "team_id",
            "team_name",
            *aggregates,
            win_rate.value().alias("win_share"),
            (col("group_rows") - col("rows_at_most") + 1).alias("place"),
        )
    )


def compute_recent_team_form(
    team_stats: DataFrame, games: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Compute each team's means over the full season and over its most recent games.

    Reloaded lines are deduplicated by game and team, keeping the lowest ``stat_id``.
    """
    group_key = ["season", "team_id"]
    valid_stats = team_stats.dropna(subset=["team_id"]).select(
        "game_id", "team_id", "stat_id", *FORM_STATS
    )
    lines = first_per_key(valid_stats, ["game_id", "team_id"], "stat_id").join(
        games.dropna(subset=["season"]), "game_id"
    )
    season_averages = lines.groupBy(*group_key).agg(
        count("game_date").alias("games_played"),
        *[avg(col(stat).cast("double")).alias(f"avg_{stat}") for stat in FORM_STATS],
    )
    recent_averages = (
        top_n_per_group(
            lines, group_key, [desc("game_date"), desc("game_id")], recent_games
        )
        .groupBy(*group_key)
        .agg(
            *[
                avg(col(stat).cast("double")).alias(f"last_{recent_games}_{stat}")
                for stat in FORM_STATS
            ]
        )
    )
    return season_averages.join(recent_averages, group_key)


def aggregate_results_by_rest(
    games: DataFrame, full_rest_days: int = FULL_REST_DAYS
) -> DataFrame:
    """Aggregate results by home and away rest days, each capped at ``full_rest_days``.

    Games that are either team's first valid result are excluded because rest days are undefined.
    """
    team_games = scan(
        unpivot_games_by_team(games.filter(has_valid_result())),
        TEAM_GAME_SERIES,
        trailing=lambda window: {"gap": days_since_previous(window)},
        lookback=1,
    ).filter(col("gap").isNotNull())
    rest_days = least("gap", lit(full_rest_days))
    matchups = team_games.groupBy("game_id", "home_score", "away_score").agg(
        F.max(when(col("at_home"), rest_days)).alias("home_rest"),
        F.max(when(~col("at_home"), rest_days)).alias("away_rest"),
    )
    home_wins = count_if(col("home_score") > col("away_score"))
    return (
        matchups.dropna(subset=["home_rest", "away_rest"])
        .groupBy("home_rest", "away_rest")
        .agg(
            count("*").alias("game_count"),
            home_wins.alias("home_wins"),
            (home_wins / count("*")).alias("home_win_share"),
            avg("home_score").alias("avg_home_score"),
            avg("away_score").alias("avg_away_score"),
        )
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings for every season, including preseason and playoff games."""
    return compute_standings(*read_tables(spark, data_dir, "games", "teams"))


def team_form(
    spark: SparkSession, data_dir: str, *, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Report each team's recent scoring, shooting and turnovers alongside its season means."""
    return compute_recent_team_form(
        *read_tables(spark, data_dir, "team_game_stats", "games"), recent_games
    )


def team_rest_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home team results for each combination of home and away rest days."""
    return aggregate_results_by_rest(read_table(spark, data_dir, "games"))
