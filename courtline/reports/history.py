"""Per-player game history: rolling form, rest days, and mergeable history summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    collect_list,
    count,
    datediff,
    desc,
    flatten,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from courtline.functions.conditions import to_indicator, coalesce_zero
from courtline.functions.form import RECENT_GAMES
from courtline.functions.ratios import Ratio
from courtline.operators.dealing import Partitioner
from courtline.operators.picks import top_n_per_group
from courtline.operators.series import SeriesSpec, scan
from courtline.sources.schemas import DATE, INT, LONG, TEXT, schema

# The series does not reset between seasons; for a single season, filter the appearances first.
PLAYER_GAME_SERIES = SeriesSpec(
    per="player_id", order=("game_date", "game_id", "stat_id"), sample_on=("stat_id",)
)

SUMMARY_SCHEMA = schema(
    player_id=LONG,
    games_played=LONG,
    all_points=LONG,
    all_scored=LONG,
    latest=ArrayType(schema(game_date=DATE, game_id=TEXT, stat_id=LONG, points=INT)),
)


def frame_sums(
    window: WindowSpec, prefix: str, start: int, end: int, stat: str = "points"
) -> dict[str, Column]:
    """Return a stat's sum and count over a window frame, as ``<prefix>_points`` and ``<prefix>_scored``.

    Null values occupy a row in the frame but are excluded from both the sum and the count.
    """
    frame = window.rowsBetween(start, end)
    return {
        f"{prefix}_points": F.sum(stat).over(frame),
        f"{prefix}_scored": count(stat).over(frame),
    }


def series_sums(prefix: str) -> dict[str, Column]:
    """Return the inputs for a scan's running sums or totals, named as in :func:`frame_sums`."""
    return {
        f"{prefix}_points": col("points"),
        f"{prefix}_scored": to_indicator(col("points").isNotNull()),
    }


def mean_of(prefix: str) -> Ratio:
    """Return the exact mean from the sum and count columns of :func:`frame_sums` or :func:`series_sums`."""
    return Ratio.of(f"{prefix}_points", f"{prefix}_scored")


def days_since_previous(window: WindowSpec) -> Column:
    """Return days since the previous game: 1 for a back-to-back, 0 on the same day, null on the first row."""
    return datediff("game_date", lag("game_date").over(window))


def with_form(appearances: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Add ``game_number``, ``games_played`` and the sums and counts for the rolling and overall means.

    ``mean_of("recent")`` includes the current game, and ``mean_of("all")`` also includes later
    games. Using either to predict the current game would leak the target.
    """
    return scan(
        appearances,
        PLAYER_GAME_SERIES,
        trailing=lambda window: frame_sums(window, "recent", 1 - recent_games, 0),
        lookback=recent_games - 1,
        running={"game_number": lit(1)},
        totals={"games_played": lit(1), **series_sums("all")},
    )


def _build_career_aggregates() -> list[Column]:
    return [
        count("stat_id").alias("games_played"),
        F.sum(coalesce_zero(col("points"))).alias("all_points"),
        count("points").alias("all_scored"),
    ]


def summarize_history(
    appearances: DataFrame,
    recent_games: int = RECENT_GAMES,
    dealer: Partitioner | None = None,
) -> DataFrame:
    """Aggregate to one bounded-size row per player: totals and the latest games, newest first.

    Both are reduced map-side, so no series needs a full sort or slicing. Map-side reduction does
    little for appearances partitioned by game; in that case, pass their partitioner as ``dealer``.
    """
    if dealer is not None:
        return _summarize_with_salting(appearances, recent_games, dealer)
    totals = appearances.groupBy("player_id").agg(*_build_career_aggregates())
    recent_appearances = top_n_per_group(
        appearances,
        ["player_id"],
        list(map(desc, PLAYER_GAME_SERIES.order)),
        recent_games,
    )
    latest_games = sort_array(
        collect_list(struct(*PLAYER_GAME_SERIES.order, "points")), asc=False
    )
    return totals.join(
        recent_appearances.groupBy("player_id").agg(latest_games.alias("latest")),
        "player_id",
    )


def _summarize_with_salting(
    appearances: DataFrame, recent_games: int, dealer: Partitioner
) -> DataFrame:
    """Aggregate by salted player key to bound task size, then merge the partial summaries."""
    salted, salted_key = dealer.deal_in_lanes(appearances, "player_id")
    recency_rank = row_number().over(
        Window.partitionBy(*salted_key).orderBy(*map(desc, PLAYER_GAME_SERIES.order))
    )
    recent_struct = when(
        col("place") <= recent_games, struct(*PLAYER_GAME_SERIES.order, "points")
    )
    partial_summaries = (
        salted.withColumn("place", recency_rank)
        .groupBy(*salted_key)
        .agg(*_build_career_aggregates(), collect_list(recent_struct).alias("latest"))
    )
    return _merge_partial_summaries(
        dealer.deal(partial_summaries, "player_id"), recent_games
    )


def merge_histories(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the summaries of two disjoint sets of appearances, whose date ranges may overlap."""
    return _merge_partial_summaries(
        left.select(*SUMMARY_SCHEMA.names).unionByName(
            right.select(*SUMMARY_SCHEMA.names)
        )
    )


def _merge_partial_summaries(
    summaries: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    games_by_recency = sort_array(flatten(collect_list("latest")), asc=False)
    return summaries.groupBy("player_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("games_played", "all_points", "all_scored")
        ],
        F.slice(games_by_recency, 1, recent_games).alias("latest"),
    )


def with_latest_form(summaries: DataFrame) -> DataFrame:
    """Add ``last_date`` and the sum and count for ``mean_of("recent")`` to history summaries."""
    non_null_points = array_compact("latest.points")
    return summaries.withColumns(
        {
            "last_date": array_max("latest.game_date"),
            "recent_points": aggregate(
                non_null_points, lit(0).cast("long"), lambda acc, points: acc + points
            ),
            "recent_scored": size(non_null_points),
        }
    )
