"""The three flagship reports: recent form, home advantage and back-to-back fatigue.

The last two group by name, which merges players who share one; ``namesake_audit`` lists those affected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from courtline.functions.form import RECENT_GAMES
from courtline.functions.ratios import Ratio
from courtline.functions.sides import is_home_team, is_away_team
from courtline.operators.joins import join_summary
from courtline.operators.picks import top_n_per_group, top_n_rows
from courtline.operators.series import plan_slices, scan
from courtline.reports.history import (
    PLAYER_GAME_SERIES,
    days_since_previous,
    frame_sums,
    mean_of,
    series_sums,
)
from courtline.sources.scratch import materialize_with_metrics
from courtline.sources.tables import join_appearances, read_appearances, read_season

# Default row limit for each report, and the minimum games and back-to-backs needed to qualify.
DEFAULT_TOP_N = 10
MIN_GAMES = 50
MIN_BACK_TO_BACKS = 10


def _build_split_aggregates(prefix: str, condition: Column) -> list[Column]:
    points = when(condition, col("points"))
    return [
        count_if(condition).alias(f"{prefix}_games"),
        F.sum(points).alias(f"{prefix}_points"),
        count(points).alias(f"{prefix}_scored"),
    ]


def _with_gap_sort_key(splits: DataFrame, first: str, second: str) -> DataFrame:
    """Add ``gap``, a sort key for the ``first`` mean minus the ``second``. It is null if either mean is null."""
    diff = mean_of(first).widened() - mean_of(second).widened()
    with_fraction = splits.withColumns(
        {"gap_top": diff.numerator, "gap_bottom": diff.denominator}
    )
    return with_fraction.withColumn(
        "gap", when(col("gap_bottom") > 0, Ratio.of("gap_top", "gap_bottom").sort_key())
    )


def _materialize_latest_appearances(
    stats: DataFrame, players: DataFrame, games: DataFrame
) -> tuple[DataFrame, Column, int]:
    """Materialize the appearances on the latest date that has any, and return them with the date and row count.

    The date is computed from one row per game, and unknown players are filtered out for that date only.
    Falls back to joining the full table if that date contains only unknown players.
    """
    games_with_stats = games.join(stats.select("game_id").distinct(), "game_id")
    for date_source in (games_with_stats, join_appearances(stats, players, games)):
        latest_date = lit(date_source.agg(F.max("game_date")).first()[0])
        appearances = join_appearances(
            stats, players, games.filter(col("game_date") == latest_date)
        )
        latest, metrics = materialize_with_metrics(
            appearances.select(
                *PLAYER_GAME_SERIES.sort_columns, "points", "player_name"
            ),
            rows=count("*"),
        )
        if metrics["rows"]:
            break
    return latest, latest_date, metrics["rows"]


def compute_latest_form(
    stats: DataFrame,
    players: DataFrame,
    games: DataFrame,
    recent_games: int = RECENT_GAMES,
) -> DataFrame:
    """Return the latest date's appearances with the sums needed for their recent and overall averages.

    Only players active on that date are processed, and their earlier games are reduced map-side to
    totals and a few lookback rows. The window therefore processes little more than one date's rows.
    """
    latest, latest_date, row_count = _materialize_latest_appearances(
        stats, players, games
    )
    history = join_summary(
        stats, latest.select("player_id").distinct(), ["player_id"], row_count
    ).join(games, "game_id")
    totals = history.groupBy("player_id").agg(
        *[F.sum(value).alias(name) for name, value in series_sums("all").items()]
    )
    prior_games = history.filter(col("game_date") < latest_date).select(
        *PLAYER_GAME_SERIES.sort_columns, "points"
    )
    lookback_games = top_n_per_group(
        prior_games,
        ["player_id"],
        list(map(desc, PLAYER_GAME_SERIES.order)),
        recent_games - 1,
    )
    windowed = plan_slices(
        latest, PLAYER_GAME_SERIES, recent_games - 1, row_count
    ).scan(
        latest.unionByName(lookback_games.drop("place"), allowMissingColumns=True),
        trailing=lambda window: frame_sums(window, "recent", 1 - recent_games, 0),
    )
    return join_summary(
        windowed.filter(col("game_date") == latest_date),
        totals,
        ["player_id"],
        row_count,
    )


def rank_by_form(form: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the output of :func:`compute_latest_form` by recent minus overall average, rounded to one decimal.

    Null differences sort first so that missing data gets noticed.
    """
    recent = mean_of("recent")
    overall = mean_of("all")
    display_columns = {
        "rolling_10_avg": recent.to_one_decimal(),
        "season_avg": overall.to_one_decimal(),
        "diff_from_season_avg": (recent - overall).to_one_decimal(),
    }
    tie_breakers = map(asc, ("player_name", "player_id", "stat_id"))
    leaders = top_n_rows(
        form.withColumns(display_columns),
        [desc_nulls_first("diff_from_season_avg"), *tie_breakers],
        top,
    )
    return leaders.select(
        "place", "player_name", "game_date", "points", *display_columns
    )


def rank_by_home_advantage(
    appearances: DataFrame, min_games: int = MIN_GAMES, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank player names by unrounded home minus away scoring average, descending with nulls first.

    Home and away are based on the stored team, so games for a former team count only toward ``total_games``.
    ``true_home_away_splits`` uses the team on the box score instead.
    """
    splits = (
        appearances.groupBy("player_name")
        .agg(
            count("*").alias("total_games"),
            *_build_split_aggregates("home", is_home_team()),
            *_build_split_aggregates("away", is_away_team()),
        )
        .filter(col("total_games") >= min_games)
        .transform(_with_gap_sort_key, "home", "away")
    )
    return top_n_rows(
        splits, [desc_nulls_first("gap"), asc("player_name")], top
    ).select(
        "place",
        "player_name",
        "total_games",
        mean_of("home").to_one_decimal().alias("avg_points_home"),
        mean_of("away").to_one_decimal().alias("avg_points_away"),
        "home_games",
        "away_games",
    )


def rank_by_fatigue(
    appearances: DataFrame,
    min_back_to_backs: int = MIN_BACK_TO_BACKS,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank player names by unrounded back-to-back minus rested scoring average, ascending with nulls last.

    A player's first appearance, or a second one on the same day, counts as neither back-to-back nor rested.
    """
    with_rest_days = scan(
        appearances,
        PLAYER_GAME_SERIES,
        trailing=lambda window: {"rest": days_since_previous(window)},
        lookback=1,
    )
    splits = (
        with_rest_days.groupBy("player_name")
        .agg(
            *_build_split_aggregates("back_to_back", col("rest") == 1),
            *_build_split_aggregates("rested", col("rest") > 1),
        )
        .filter(col("back_to_back_games") >= min_back_to_backs)
        .transform(_with_gap_sort_key, "back_to_back", "rested")
    )
    return top_n_rows(splits, [asc_nulls_last("gap"), asc("player_name")], top).select(
        "place",
        "player_name",
        "back_to_back_games",
        mean_of("back_to_back").to_one_decimal().alias("avg_points_back_to_back"),
        mean_of("rested").to_one_decimal().alias("avg_points_with_rest"),
    )


def hot_cold_players(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    recent_games: int = RECENT_GAMES,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """List the players on the latest game date whose recent scoring most exceeds their overall average."""
    return rank_by_form(
        compute_latest_form(*read_season(spark, data_dir, season), recent_games), top
    )


def home_away_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    min_games: int = MIN_GAMES,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """List the qualifying players with the largest home scoring advantage."""
    return rank_by_home_advantage(
        read_appearances(spark, data_dir, season), min_games, top
    )


def rest_days_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    min_back_to_backs: int = MIN_BACK_TO_BACKS,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """List the players whose scoring drops most in the second game of a back-to-back."""
    return rank_by_fatigue(
        read_appearances(spark, data_dir, season), min_back_to_backs, top
    )
