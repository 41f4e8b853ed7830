"""Backfill games from raw responses when their box score lines are missing from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from courtline.ingest.games import add_box_scores, add_from_games
from courtline.ingest.validation import ValidatedFeeds, validate_games
from courtline.operators.joins import join_summary
from courtline.operators.series import SeriesSpec, with_row_number
from courtline.quality.audits import find_games_to_refetch
from courtline.sources.box_scores import (
    RESULT_SETS,
    parse_responses,
    explode_box_score_lines,
)
from courtline.sources.feeds import LEAGUE_ID, SEASON, filter_game_list
from courtline.sources.schemas import LOADED_TABLES
from courtline.sources.scratch import materialize
from courtline.sources.store import open_store
from courtline.sources.tables import read_tables


def parse_box_score_responses(responses: DataFrame) -> list[DataFrame]:
    """Build player and team feeds from each game's first response that has lines in both result sets."""
    lines = materialize(explode_box_score_lines(parse_responses(responses)))
    selected_ids = (
        lines.groupBy("game_id", "response_id")
        .agg(count_distinct("result_set").alias("kinds"))
        .filter(col("kinds") == len(RESULT_SETS))
        .groupBy("game_id")
        .agg(F.min("response_id").alias("response_id"))
    )
    order_spec = SeriesSpec(order=("response_id", "result_set", "line_number"))
    feed = materialize(
        with_row_number(
            join_summary(lines, selected_ids, selected_ids.columns),
            order_spec,
            "src_seq",
        )
    )
    return [feed.filter(col("result_set") == result_set) for result_set in RESULT_SETS]


def recover_box_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
) -> DataFrame:
    """Backfill games with missing box score lines from raw responses, and return each game's validation result."""
    store = open_store(spark, data_dir, store_dir, *LOADED_TABLES)
    game_list, *line_feeds, responses = read_tables(
        spark,
        data_dir,
        "game_feed",
        "player_line_feed",
        "team_line_feed",
        "box_score_responses",
    )
    games = filter_game_list(game_list, season, league_id)
    missing_ids = materialize(
        find_games_to_refetch(games, *line_feeds, responses).select("game_id")
    )
    lines = parse_box_score_responses(
        responses.join(missing_ids, "game_id", "left_semi")
    )
    outcomes = materialize(
        validate_games(
            games.join(missing_ids, "game_id", "left_semi"), *lines, store.read("teams")
        )
    )

    feeds = ValidatedFeeds(season, outcomes, *lines)
    add_box_scores(store, feeds)
    add_from_games(store, feeds, "games")
    return outcomes.select("game_id", "status", "reason")
