"""Queries for the player dashboard: name list, search, chart series, headline and game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    format_string,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from courtline.functions.form import (
    COLD,
    FORM_THRESHOLD,
    HOT,
    RECENT_GAMES,
    form_status,
)
from courtline.operators.series import SeriesSpec, with_row_number, scan
from courtline.reports.history import (
    PLAYER_GAME_SERIES,
    mean_of,
    summarize_history,
    with_form,
    with_latest_form,
)
from courtline.sources.tables import (
    ensure_min_parallelism,
    read_appearances,
    read_season,
    read_table,
)

# The dashboard's default player and search pattern.
FEATURED_PLAYER = "Tavrin Okolesh"
FEATURED_SEARCH = "^tavrin|ić"


def index_player_names(players: DataFrame) -> DataFrame:
    """Number the distinct names in code point order; players without games are included."""
    names = players.select("player_name").distinct()
    return with_row_number(
        names, SeriesSpec(order=("player_name",)), "list_number"
    ).orderBy("list_number")


def search_players(players: DataFrame, pattern: str) -> DataFrame:
    """Filter names by a Unicode case-insensitive regex, and flag the match with the lowest player id."""
    matches = players.filter(col("player_name").rlike(f"(?iu){pattern}"))
    is_first = col("player_id") == matches.agg(F.min("player_id")).scalar()
    return matches.select("player_id", "player_name", is_first.alias("is_first"))


def resolve_player_name(players: DataFrame, name: str | None) -> str | None:
    """Return ``name``, defaulting to the featured player if present, or else the first name in sort order."""
    if name is not None:
        return name
    featured = when(bool_or(col("player_name") == FEATURED_PLAYER), FEATURED_PLAYER)
    return players.agg(featured.otherwise(F.min("player_name"))).first()[0]


def build_timelines(
    appearances: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Return each appearance with the player's rolling and overall scoring averages."""
    return with_form(appearances, recent_games).select(
        "stat_id",
        "player_id",
        "player_name",
        "game_date",
        "game_number",
        "points",
        "rebounds",
        "assists",
        mean_of("recent").value().alias("rolling_10_avg"),
        mean_of("all").value().alias("season_avg"),
    )


def rank_by_recency(appearances: DataFrame) -> DataFrame:
    """Number appearances newest first in a single sequence, even across players who share a name."""
    global_series = SeriesSpec(
        order=PLAYER_GAME_SERIES.order, sample_on=PLAYER_GAME_SERIES.sample_on
    )
    numbered = scan(
        appearances,
        global_series,
        running={"from_oldest": lit(1)},
        totals={"length": lit(1)},
    )
    return numbered.select(
        (col("length") - col("from_oldest") + 1).alias("log_number"),
        "stat_id",
        "player_id",
        "player_name",
        "game_date",
        "points",
        "rebounds",
        "assists",
    ).orderBy("log_number")


def compute_form_by_name(
    stats: DataFrame,
    players: DataFrame,
    games: DataFrame,
    recent_games: int = RECENT_GAMES,
) -> DataFrame:
    """Compute form for each player name as of its latest game.

    For players who share a name, game counts are summed and form comes from whoever played last.
    Names are joined after aggregating to one row per player, which avoids join skew from the shared id.
    """
    form_sums = struct("recent_points", "recent_scored", "all_points", "all_scored")
    last_game = col("latest")[0]
    return (
        with_latest_form(
            summarize_history(
                ensure_min_parallelism(stats).join(games, "game_id"), recent_games
            )
        )
        .join(players, "player_id")
        .groupBy("player_name")
        .agg(
            F.sum("games_played").alias("games_played"),
            max_by(
                form_sums, struct(last_game.game_date, last_game.game_id, "player_id")
            ).alias("form"),
        )
        .select("player_name", "games_played", "form.*")
    )


def summarize_form(forms: DataFrame, threshold: int = FORM_THRESHOLD) -> DataFrame:
    """Derive overall and recent averages, their difference and form status from :func:`compute_form_by_name`."""
    diff = mean_of("recent") - mean_of("all")
    return forms.select(
        "player_name",
        "games_played",
        mean_of("all").value().alias("season_avg"),
        mean_of("recent").value().alias("rolling_10_avg"),
        diff.value().alias("diff"),
        form_status(diff, threshold).alias("status"),
        diff.signed_text().alias("diff_text"),
    )


def format_form_cards(
    forms: DataFrame, recent_games: int = RECENT_GAMES, threshold: int = FORM_THRESHOLD
) -> DataFrame:
    """Format the output of :func:`compute_form_by_name` as three one-decimal figures and a headline."""
    recent = mean_of("recent")
    overall = mean_of("all")
    diff = recent - overall
    status = form_status(diff, threshold)
    template = f"%s is %s: %s points %s their average in the last {recent_games} games."
    headline = when(
        status.isin(HOT, COLD),
        format_string(
            template,
            "player_name",
            lower(status),
            diff.magnitude_text(),
            when(diff > 0, "over").otherwise("under"),
        ),
    ).otherwise(concat("player_name", lit(" is scoring about as usual.")))
    return forms.select(
        "player_name",
        "games_played",
        overall.to_one_decimal()
        .cast("decimal(18,1)")
        .cast("string")
        .alias("season_avg_text"),
        recent.to_one_decimal()
        .cast("decimal(18,1)")
        .cast("string")
        .alias("rolling_10_avg_text"),
        diff.signed_text().alias("diff_text"),
        headline.alias("headline"),
    )


def player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names for the player picker."""
    return index_player_names(read_table(spark, data_dir, "players"))


def find_player(
    spark: SparkSession, data_dir: str, *, pattern: str = FEATURED_SEARCH
) -> DataFrame:
    """Search player names with a regular expression."""
    return search_players(read_table(spark, data_dir, "players"), pattern)


def player_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return game numbers and scoring averages over time, for one name (sorted by date) or all players."""
    timelines = build_timelines(read_appearances(spark, data_dir, season, name))
    return (
        timelines
        if name is None
        else timelines.orderBy("game_date", "player_id", "game_number")
    )


def player_form_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Classify players as hot, cold or neutral as of their latest game, optionally filtered by name."""
    return summarize_form(
        compute_form_by_name(*read_season(spark, data_dir, season, name))
    )


def player_form_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Format the dashboard's headline figures and form message, optionally filtered by name."""
    return format_form_cards(
        compute_form_by_name(*read_season(spark, data_dir, season, name))
    )


def scoring_series(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return the points and rolling average chart series for one player name, oldest game first."""
    resolved_name = resolve_player_name(read_table(spark, data_dir, "players"), name)
    return (
        with_form(read_appearances(spark, data_dir, season, resolved_name))
        .orderBy(*PLAYER_GAME_SERIES.order)
        .select(
            "stat_id",
            "game_date",
            "points",
            mean_of("recent").value().alias("rolling_10_avg"),
        )
    )


def player_game_log(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return the game log for an exact player name, numbered newest first."""
    resolved_name = resolve_player_name(read_table(spark, data_dir, "players"), name)
    return rank_by_recency(read_appearances(spark, data_dir, season, resolved_name))
