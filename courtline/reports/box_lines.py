"""Reports that read the raw feeds, because the stored stats do not record a player's team in each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lag, when

from courtline.functions.conditions import to_indicator
from courtline.functions.parsing import (
    count_or_null,
    count_or_zero,
    is_away_matchup,
    is_home_matchup,
    parse_iso_date,
)
from courtline.operators.dealing import Partitioner
from courtline.operators.joins import join_summary
from courtline.operators.picks import first_per_key, top_n_per_group
from courtline.operators.series import SeriesSpec, plan_slices
from courtline.reports.dashboard import FEATURED_SEARCH, search_players
from courtline.sources.feeds import (
    LEAGUE_ID,
    LINE_KEY,
    SEASON,
    filter_attributed_lines,
    filter_game_list,
)
from courtline.sources.schemas import HEADLINE_COUNTS
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_tables

PLAYER_LINE_SERIES = SeriesSpec(
    per="player_id", order=("game_date", "game_id", "team_id")
)
MATCHUP_LOG_LENGTH = 5


def join_lines_to_game_list(
    player_lines: DataFrame, game_list: DataFrame, *value_columns: str
) -> DataFrame:
    """Join each played box score line to its team's ``game_date`` and ``matchup``.

    Both inputs are deduplicated, keeping the first record by ``src_seq``. ``value_columns`` lists the
    line columns to keep. Unparseable dates become null.
    """
    lines = filter_attributed_lines(player_lines).select(
        *LINE_KEY, "src_seq", *value_columns
    )
    team_games = game_list.select(
        "game_id", "team_id", "src_seq", "game_date", "matchup"
    )
    partitioned_lines = Partitioner.of(player_lines).deal(lines, "game_id", "team_id")
    deduped_lines = first_per_key(partitioned_lines, LINE_KEY, "src_seq").drop(
        "src_seq"
    )
    deduped_team_games = (
        first_per_key(team_games, ["game_id", "team_id"], "src_seq")
        .withColumn("game_date", parse_iso_date(col("game_date")))
        .drop("src_seq")
    )
    return join_summary(deduped_lines, deduped_team_games, ["game_id", "team_id"])


def get_latest_matchups(
    player_lines: DataFrame, game_list: DataFrame, length: int = MATCHUP_LOG_LENGTH
) -> DataFrame:
    """Return each player's latest ``length`` box score lines with a valid date, numbered from 1."""
    lines = join_lines_to_game_list(
        player_lines, game_list, *HEADLINE_COUNTS.values()
    ).dropna(subset=["game_date"])
    return top_n_per_group(
        lines, ["player_id"], list(map(desc, PLAYER_LINE_SERIES.order)), length
    ).select(
        "player_id",
        col("place").alias("log_number"),
        "game_id",
        "game_date",
        "matchup",
        *[
            count_or_null(col(feed_column)).alias(stat)
            for stat, feed_column in HEADLINE_COUNTS.items()
        ],
    )


def compute_team_stints(player_lines: DataFrame, game_list: DataFrame) -> DataFrame:
    """Group each player's consecutive dated games for one team into stints. Rejoining a team starts a new stint."""
    lines = materialize(
        join_lines_to_game_list(player_lines, game_list)
        .dropna(subset=["game_date"])
        .drop("matchup")
    )
    slices = plan_slices(lines, PLAYER_LINE_SERIES, lookback=1)
    with_previous_team = slices.scan(
        lines, trailing=lambda window: {"team_before": lag("team_id").over(window)}
    )
    numbered = slices.scan(
        with_previous_team,
        running={
            "stint_number": to_indicator(~col("team_id").eqNullSafe(col("team_before")))
        },
    )
    stints = materialize(
        numbered.groupBy("player_id", "stint_number", "team_id").agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            count("*").alias("games_played"),
        )
    )
    next_stints = stints.select(
        "player_id",
        (col("stint_number") - 1).alias("stint_number"),
        col("first_date").alias("next_start"),
    )
    return stints.join(next_stints, ["player_id", "stint_number"], "left")


def compute_splits_by_actual_team(
    player_lines: DataFrame, game_list: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute home/away scoring splits from the game list, and count games not played for the stored team."""
    is_home = is_home_matchup(col("matchup"))
    is_away = is_away_matchup(col("matchup"))
    home_away_lines = (
        join_lines_to_game_list(player_lines, game_list, "pts")
        .filter(is_home | is_away)
        .withColumn("at_home", is_home)
    )
    stored_teams = players.select("player_id", col("team_id").alias("stored_team_id"))
    points = count_or_zero(col("pts"))
    return (
        home_away_lines.join(stored_teams, "player_id", "left")
        .groupBy("player_id")
        .agg(
            count_if("at_home").alias("home_games"),
            count_if(~col("at_home")).alias("away_games"),
            avg(when(col("at_home"), points)).alias("avg_points_home"),
            avg(when(~col("at_home"), points)).alias("avg_points_away"),
            count_if(~col("team_id").eqNullSafe(col("stored_team_id"))).alias(
                "other_team_games"
            ),
        )
    )


def matchup_log(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
    length: int = MATCHUP_LOG_LENGTH,
) -> DataFrame:
    """Return each player's latest games and opponents directly from the feeds, without requiring a load."""
    lines, game_list = read_tables(spark, data_dir, "player_line_feed", "game_feed")
    return get_latest_matchups(
        lines, filter_game_list(game_list, season, league_id), length
    )


def searched_matchup_log(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = FEATURED_SEARCH,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
    length: int = MATCHUP_LOG_LENGTH,
) -> DataFrame:
    """Search players by name and return the latest games and opponents for the match with the lowest id."""
    lines, game_list, players = read_tables(
        spark, data_dir, "player_line_feed", "game_feed", "players"
    )
    first_match_id = search_players(players, pattern).agg(F.min("player_id")).scalar()
    player_lines = lines.filter(col("player_id") == first_match_id)
    return get_latest_matchups(
        player_lines, filter_game_list(game_list, season, league_id), length
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's team history across all seasons and leagues in the feeds."""
    return compute_team_stints(
        *read_tables(spark, data_dir, "player_line_feed", "game_feed")
    )


def true_home_away_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
) -> DataFrame:
    """Return home/away scoring splits by box score team, so that traded players are handled correctly."""
    lines, game_list, players = read_tables(
        spark, data_dir, "player_line_feed", "game_feed", "players"
    )
    return compute_splits_by_actual_team(
        lines, filter_game_list(game_list, season, league_id), players
    )
