"""Audits beyond constraint checks: score mismatches, missing box scores, duplicate names and unparseable minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from courtline.functions.conditions import coalesce_zero
from courtline.functions.names import normalize_name
from courtline.functions.parsing import (
    decimal_minutes,
    first_failure_reason,
    classify_minutes_format,
)
from courtline.operators.joins import with_group_aggregates, with_membership
from courtline.sources.feeds import LEAGUE_ID, SEASON, filter_game_list
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_table, read_tables


def with_line_totals(
    games_df: DataFrame, team_stats_df: DataFrame, player_stats_df: DataFrame
) -> DataFrame:
    """Add each game's ``team_rows`` and ``player_rows`` counts and point totals. Totals are null if there are no rows."""
    for level, stats_df in (("team", team_stats_df), ("player", player_stats_df)):
        count_col = f"{level}_rows"
        totals_df = stats_df.groupBy("game_id").agg(
            count("*").alias(count_col), F.sum("points").alias(f"{level}_points")
        )
        games_df = games_df.join(totals_df, "game_id", "left").withColumn(
            count_col, coalesce_zero(col(count_col))
        )
    return games_df


def compare_scores_to_line_totals(
    games_df: DataFrame, team_stats_df: DataFrame, player_stats_df: DataFrame
) -> DataFrame:
    """Compare each final score with its stat line totals. Rows are not deduplicated, so duplicate loads are detected."""
    score_total = col("home_score").cast("long") + col("away_score")
    failure_reason = first_failure_reason(
        no_stats=(col("team_rows") == 0) | (col("player_rows") == 0),
        no_score=score_total.isNull(),
        team_mismatch=~score_total.eqNullSafe(col("team_points")),
        player_mismatch=~score_total.eqNullSafe(col("player_points")),
    )
    return with_line_totals(games_df, team_stats_df, player_stats_df).select(
        "game_id",
        score_total.alias("score_total"),
        "team_rows",
        "player_rows",
        "team_points",
        "player_points",
        coalesce(failure_reason, lit("ok")).alias("status"),
    )


def find_games_to_refetch(
    game_list_df: DataFrame,
    player_lines_df: DataFrame,
    team_lines_df: DataFrame,
    responses_df: DataFrame,
) -> DataFrame:
    """Return listed games that are missing player or team stat lines, with the status of the latest fetch attempt."""
    games_df = game_list_df.select("game_id").distinct()
    for flag_col, lines_df in (
        ("has_player_lines", player_lines_df),
        ("has_team_lines", team_lines_df),
    ):
        games_df = with_membership(
            games_df, lines_df.select("game_id").distinct(), "game_id", flag_col
        )
    attempts_df = responses_df.groupBy("game_id").agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        max_by("http_status", struct("fetched_at", "response_id")).alias(
            "last_http_status"
        ),
    )
    incomplete_df = games_df.filter(~(col("has_player_lines") & col("has_team_lines")))
    return incomplete_df.join(attempts_df, "game_id", "left").withColumn(
        "attempts", coalesce_zero(col("attempts"))
    )


def find_duplicate_names(players_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return players who share a normalized name with another id, with counts of normalized and exact matches."""
    normalized_df = materialize(
        players_df.select(
            "player_id",
            "player_name",
            normalize_name(col("player_name")).alias("folded_name"),
        )
    )
    duplicates_df = with_group_aggregates(
        normalized_df, ["folded_name"], similar_ids=count("*")
    ).filter(col("similar_ids") > 1)
    stat_counts_df = stats_df.groupBy("player_id").agg(count("*").alias("stat_rows"))
    return (
        with_group_aggregates(duplicates_df, ["player_name"], exact_ids=count("*"))
        .join(stat_counts_df, "player_id", "left")
        .withColumn("stat_rows", coalesce_zero(col("stat_rows")))
        .select(
            "player_id",
            "player_name",
            "folded_name",
            "similar_ids",
            "exact_ids",
            "stat_rows",
        )
    )


def audit_minutes_formats(player_lines_df: DataFrame) -> DataFrame:
    """Return the format and parsed value of the minutes played for each distinct feed record."""
    records_df = player_lines_df.select("src_seq", "mins").distinct()
    mins = col("mins")
    return records_df.withColumns(
        {
            "mins_form": classify_minutes_format(mins),
            "minutes_played": decimal_minutes(mins),
        }
    )


def parse_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the minutes played on every raw stat line to show which formats occur and which would fail."""
    return audit_minutes_formats(read_table(spark, data_dir, "player_line_feed"))


def reconcile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored game's team and player stat lines sum to its final score."""
    return compare_scores_to_line_totals(
        *read_tables(spark, data_dir, "games", "team_game_stats", "player_game_stats")
    )


def missing_box_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
) -> DataFrame:
    """List the games whose box scores need to be fetched or parsed again."""
    game_list_df, *other_dfs = read_tables(
        spark,
        data_dir,
        "game_feed",
        "player_line_feed",
        "team_line_feed",
        "box_score_responses",
    )
    return find_games_to_refetch(
        filter_game_list(game_list_df, season, league_id), *other_dfs
    )


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players who share a name, either exactly or after normalizing case, whitespace and Unicode form."""
    return find_duplicate_names(
        *read_tables(spark, data_dir, "players", "player_game_stats")
    )
