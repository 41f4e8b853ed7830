"""League-wide reports: leaderboards, per-36 rates, subtotals and stat distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_get,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from courtline.functions.conditions import to_indicator
from courtline.functions.ratios import Ratio, to_hundredths
from courtline.functions.sides import side_name
from courtline.operators.dealing import NOOP_PARTITIONER, Partitioner
from courtline.operators.picks import top_n_per_group
from courtline.operators.series import with_cumulative_counts
from courtline.sources.schemas import HEADLINE_COUNTS, PLAYER_COUNTS
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_appearances, build_stats_salter

PERCENTILE_LEVELS = (10, 25, 50, 75, 90, 99)

# Bounds the quantile sketch's relative rank error at 0.1%.
_QUANTILE_ACCURACY = 1000


def rank_season_leaders(
    appearances: DataFrame, min_games: int = 10, top: int = 10
) -> DataFrame:
    """Rank players by per-game mean for each season and stat, ignoring games where the stat is null."""
    stat_aggregates = [
        struct(
            lit(stat).alias("stat_name"),
            F.sum(stat).alias("total"),
            count(stat).alias("games_played"),
        )
        for stat in PLAYER_COUNTS
    ]
    per_game = Ratio.of("total", "games_played")
    qualified = (
        appearances.filter(col("season").isNotNull())
        .groupBy("season", "player_id", "player_name")
        .agg(array(*stat_aggregates).alias("tallies"))
        .select("season", "player_id", "player_name", inline("tallies"))
        .filter(col("games_played") >= min_games)
        .withColumn("standing", per_game.sort_key())
    )
    return top_n_per_group(
        qualified, ["season", "stat_name"], [desc("standing"), asc("player_id")], top
    ).select(
        "season",
        "stat_name",
        "place",
        "player_id",
        "player_name",
        "games_played",
        per_game.value().alias("per_game"),
    )


def compute_per_36_rates(appearances: DataFrame, min_minutes: int = 100) -> DataFrame:
    """Compute each player's per-36-minute rates and scoring percentile (cumulative distribution) by season.

    Only appearances with positive minutes and non-null points, rebounds and assists are used.
    """
    player_seasons = materialize(
        appearances.filter(col("minutes_played") > 0)
        .dropna(subset=["season", *HEADLINE_COUNTS])
        .groupBy("season", "player_id")
        .agg(
            to_hundredths(F.sum("minutes_played")).alias("hundredths"),
            *[F.sum(stat).alias(stat) for stat in HEADLINE_COUNTS],
        )
        .filter(col("hundredths") >= min_minutes * 100)
        .withColumn("pace", Ratio.of("points", "hundredths").widened().sort_key())
    )
    return with_cumulative_counts(player_seasons, "season", "pace").select(
        "season",
        "player_id",
        (col("hundredths") / 100).alias("total_minutes"),
        *[
            (col(stat) * 3600 / col("hundredths")).alias(f"{stat}_per_36")
            for stat in HEADLINE_COUNTS
        ],
        (col("rows_at_most") / col("group_rows")).alias("points_percentile"),
    )


def build_scoring_cube(
    appearances: DataFrame, partitioner: Partitioner = NOOP_PARTITIONER
) -> DataFrame:
    """Aggregate over every grouping set of season, position and side.

    ``rollup_code`` is a bitmask that distinguishes subtotals from null dimension values: 4, 2 and 1
    are set when season, position and side, respectively, are rolled up. Rows are pre-aggregated per
    player, so the cube expands player totals rather than individual appearances.
    """
    dimensions = ["season", "player_position", "side"]
    measures = {
        "games": lit(1),
        "points": col("points"),
        "scored": to_indicator(col("points").isNotNull()),
        "hundredths": to_hundredths(col("minutes_played")),
        "timed": to_indicator(col("minutes_played").isNotNull()),
    }
    masked_dimensions = {
        name: when(bit_get("rollup_code", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    # Unlike ``cube``, ``explode`` keeps a player's rows in one partition, so grouping by player needs no shuffle.
    per_player = (
        partitioner.totals(
            appearances.withColumn("side", side_name()),
            "player_id",
            dimensions,
            measures,
        )
        .withColumn("rollup_code", explode(lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy("rollup_code", *dimensions, "player_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    cube = per_player.groupBy("rollup_code", *dimensions).agg(
        F.sum("games").alias("appearances"),
        count("player_id").alias("player_count"),
        try_divide(F.sum("points"), F.sum("scored")).alias("avg_points"),
        try_divide(F.sum("hundredths"), F.sum("timed") * 100).alias("avg_minutes"),
    )
    return cube.select(
        "rollup_code",
        *dimensions,
        "appearances",
        "player_count",
        "avg_points",
        "avg_minutes",
    )


def estimate_stat_quantiles(
    appearances: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Estimate percentiles of points and minutes per season and position with mergeable sketches."""
    probabilities = [level / 100 for level in levels]
    quantile_aggregates = [
        struct(
            lit(stat).alias("stat_name"),
            count(stat).alias("value_count"),
            percentile_approx(
                col(stat).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for stat in ("points", "minutes_played")
    ]
    return (
        appearances.groupBy("season", "player_position")
        .agg(array(*quantile_aggregates).alias("spreads"))
        .select("season", "player_position", inline("spreads"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percent_level", get(lit(list(levels)), col("index")))
        .select(
            "season",
            "player_position",
            "stat_name",
            "percent_level",
            "value_count",
            "estimate",
        )
    )


def season_leaders(
    spark: SparkSession, data_dir: str, *, min_games: int = 10, top: int = 10
) -> DataFrame:
    """Build each season's leaderboards for all seven box score counting stats."""
    return rank_season_leaders(read_appearances(spark, data_dir), min_games, top)


def per_36_percentiles(
    spark: SparkSession, data_dir: str, *, min_minutes: int = 100
) -> DataFrame:
    """Report per-36-minute rates and scoring percentiles, so starters and reserves are comparable."""
    return compute_per_36_rates(read_appearances(spark, data_dir), min_minutes)


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute scoring and minutes for every combination of season, position and side."""
    return build_scoring_cube(
        read_appearances(spark, data_dir), build_stats_salter(spark, data_dir)
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of points and minutes for each season and position."""
    return estimate_stat_quantiles(read_appearances(spark, data_dir))
