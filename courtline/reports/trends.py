"""Player form trends: daily leaders, hot and cold streaks, smoothed scoring and hit rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from courtline.functions.conditions import to_indicator
from courtline.functions.form import (
    HOT,
    MIN_HISTORY,
    NEUTRAL,
    RECENT_GAMES,
    form_status,
)
from courtline.functions.ratios import Ratio
from courtline.operators.picks import last_per_key, top_n_per_group
from courtline.operators.series import plan_slices, scan
from courtline.operators.smoothing import with_smoothed
from courtline.reports.history import (
    PLAYER_GAME_SERIES,
    frame_sums,
    mean_of,
    series_sums,
)
from courtline.sources.schemas import HEADLINE_COUNTS
from courtline.sources.tables import read_appearances


def rank_form_leaders_by_date(appearances: DataFrame, top: int = 10) -> DataFrame:
    """Rank the hottest and coldest players by rolling minus cumulative mean, as of the end of each date.

    Appearances with null points are ignored. Players with a difference of exactly zero are excluded.
    """
    point_in_time_sums = scan(
        appearances.filter(col("points").isNotNull()),
        PLAYER_GAME_SERIES,
        trailing=lambda window: frame_sums(window, "recent", 1 - RECENT_GAMES, 0),
        lookback=RECENT_GAMES - 1,
        running=series_sums("past"),
    ).select(
        "player_id",
        "game_date",
        "recent_points",
        "recent_scored",
        "past_points",
        "past_scored",
    )
    mean_diff = mean_of("recent") - mean_of("past")
    candidates = (
        last_per_key(point_in_time_sums, ["player_id", "game_date"], "past_scored")
        .filter(mean_diff.numerator != 0)
        .select(
            "game_date",
            when(mean_diff > 0, "hot").otherwise("cold").alias("list_name"),
            "player_id",
            mean_of("recent").value().alias("rolling_10_avg"),
            mean_of("past").value().alias("avg_to_date"),
            mean_diff.value().alias("diff"),
            F.abs(mean_diff.numerator).alias("size_top"),
            mean_diff.denominator.alias("size_bottom"),
        )
        .withColumn("size", Ratio.of("size_top", "size_bottom").sort_key())
    )
    leaders = top_n_per_group(
        candidates, ["game_date", "list_name"], [desc("size"), asc("player_id")], top
    )
    return leaders.select(
        "game_date",
        "list_name",
        "place",
        "player_id",
        "rolling_10_avg",
        "avg_to_date",
        "diff",
    )


def find_hot_and_cold_streaks(appearances: DataFrame) -> DataFrame:
    """Find each streak of consecutive hot or cold appearances and its peak deviation from the overall mean.

    Uses gaps and islands: a streak starts when the status differs from that of the previous game's
    window, and a running count of streak starts numbers the streaks.
    """

    def build_recent_and_prior_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            **frame_sums(window, "recent", 1 - RECENT_GAMES, 0),
            **frame_sums(window, "prior", -RECENT_GAMES, -1),
        }

    slice_plan = plan_slices(appearances, PLAYER_GAME_SERIES, lookback=RECENT_GAMES)
    player_games = slice_plan.with_cut_series_stored(
        appearances.select(*PLAYER_GAME_SERIES.sort_columns, "points")
    )
    mean_diff = mean_of("recent") - mean_of("all")
    streak_games = (
        slice_plan.scan(
            player_games,
            trailing=build_recent_and_prior_sums,
            totals=series_sums("all"),
        )
        .withColumns({"status": form_status(mean_diff), "diff": mean_diff.value()})
        .filter(col("status") != NEUTRAL)
    )
    is_streak_start = col("status") != form_status(mean_of("prior") - mean_of("all"))
    return (
        slice_plan.scan(
            streak_games, running={"spell_number": to_indicator(is_streak_start)}
        )
        .groupBy("player_id", "spell_number", "status")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            count("*").alias("games_played"),
            when(col("status") == HOT, F.max("diff"))
            .otherwise(F.min("diff"))
            .alias("peak_diff"),
        )
    )


def compute_hit_rates(appearances: DataFrame) -> DataFrame:
    """Compute prop hit rates and streaks for points, rebounds and assists.

    The prop line is the mean of the previous ten games. A game is graded if its stat is non-null
    and the line is based on at least three values; a tie counts as a miss. Streaks are identified
    by grouping on the running count of misses.
    """

    def build_prop_line_sums(window: WindowSpec) -> dict[str, Column]:
        sums_per_stat = [
            frame_sums(window, stat, -RECENT_GAMES, -1, stat)
            for stat in HEADLINE_COUNTS
        ]
        return {name: column for sums in sums_per_stat for name, column in sums.items()}

    def is_over(stat: str) -> Column:
        prop_line = mean_of(stat)
        return when(
            prop_line.denominator >= MIN_HISTORY,
            col(stat) * prop_line.denominator > prop_line.numerator,
        )

    slice_plan = plan_slices(appearances, PLAYER_GAME_SERIES, lookback=RECENT_GAMES)
    player_games = slice_plan.with_cut_series_stored(
        appearances.select(*PLAYER_GAME_SERIES.sort_columns, *HEADLINE_COUNTS)
    )
    with_prop_lines = slice_plan.scan(player_games, trailing=build_prop_line_sums)
    with_misses = slice_plan.scan(
        with_prop_lines,
        running={
            f"{stat}_misses": to_indicator(~is_over(stat)) for stat in HEADLINE_COUNTS
        },
    )
    outcome_structs = [
        struct(
            lit(stat).alias("stat_name"),
            is_over(stat).alias("over"),
            col(f"{stat}_misses").alias("misses"),
        )
        for stat in HEADLINE_COUNTS
    ]
    streaks = (
        with_misses.select("player_id", inline(array(*outcome_structs)))
        .filter(col("over").isNotNull())
        .groupBy("player_id", "stat_name", "misses")
        .agg(count("*").alias("games"), count_if("over").alias("streak"))
    )
    return streaks.groupBy("player_id", "stat_name").agg(
        F.sum("games").alias("graded"),
        F.sum("streak").alias("overs"),
        (F.sum("streak") / F.sum("games")).alias("hit_rate"),
        F.max("streak").alias("longest_streak"),
        max_by("streak", "misses").alias("current_streak"),
    )


def compute_scoring_ewma(appearances: DataFrame, span: int = RECENT_GAMES) -> DataFrame:
    """Compute the exponentially weighted scoring mean before and after each appearance with non-null points."""
    valid_appearances = appearances.filter(col("points").isNotNull())
    return with_smoothed(valid_appearances, PLAYER_GAME_SERIES, "points", span).select(
        "stat_id",
        "player_id",
        "game_date",
        "points",
        col("smoothed_before").alias("form_before"),
        col("smoothed_after").alias("form_after"),
    )


def daily_form_leaders(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Report the hot and cold leaderboards as of each game date."""
    return rank_form_leaders_by_date(read_appearances(spark, data_dir), top)


def form_spells(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Report each player's hot and cold streaks with their dates, length and peak deviation."""
    return find_hot_and_cold_streaks(read_appearances(spark, data_dir, season))


def prop_hit_rates(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Report how often, and for how many consecutive games, players exceed their rolling means."""
    return compute_hit_rates(read_appearances(spark, data_dir, season))


def weighted_form(
    spark: SparkSession, data_dir: str, *, span: int = RECENT_GAMES
) -> DataFrame:
    """Report scoring form with exponentially decaying weights, avoiding a fixed window's hard cutoff."""
    return compute_scoring_ewma(read_appearances(spark, data_dir), span)
