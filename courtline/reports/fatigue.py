"""Reports on scoring by days of rest and on rolling player workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    least,
    lit,
    stddev_samp,
    unix_date,
)

from courtline.functions.conditions import coalesce_zero
from courtline.functions.ratios import from_hundredths, to_hundredths
from courtline.operators.dealing import NOOP_PARTITIONER, Partitioner
from courtline.operators.series import scan
from courtline.reports.history import (
    PLAYER_GAME_SERIES,
    days_since_previous,
    mean_of,
    series_sums,
)
from courtline.sources.tables import read_appearances, build_stats_salter

LONG_REST_DAYS = 7
WORKLOAD_DAYS = (7, 28)


def compute_scoring_by_rest(
    appearances: DataFrame, long_rest_days: int = LONG_REST_DAYS
) -> DataFrame:
    """Compute the average deviation of points from each player's own mean, grouped by days of rest.

    Using a per-player baseline controls for selection bias in which players get rested.
    Days of rest are capped at ``long_rest_days``.
    """
    with_rest_days = scan(
        appearances,
        PLAYER_GAME_SERIES,
        trailing=lambda window: {"gap": days_since_previous(window)},
        lookback=1,
        totals=series_sums("all"),
    )
    deviation = col("points") - mean_of("all").value()
    return (
        with_rest_days.dropna(subset=["gap", "points"])
        .groupBy(least("gap", lit(long_rest_days)).alias("days_rest"))
        .agg(
            count("*").alias("appearances"),
            count_distinct("player_id").alias("player_count"),
            avg("points").alias("avg_points"),
            avg(deviation).alias("avg_excess"),
            stddev_samp(deviation).alias("sd_excess"),
        )
    )


def compute_workloads(
    appearances: DataFrame,
    periods: Sequence[int] = WORKLOAD_DAYS,
    dealer: Partitioner = NOOP_PARTITIONER,
) -> DataFrame:
    """Sum each player's games and minutes over trailing calendar-day windows, excluding the current date.

    Rows are pre-aggregated by day, so each window partition is bounded by the number of dates.
    """
    group_key = ["player_id", "game_date"]
    daily_aggs = [
        count("*").alias("games"),
        to_hundredths(F.sum("minutes_played")).alias("hundredths"),
    ]
    daily_totals = dealer.deal(
        dealer.deal(appearances, *group_key).groupBy(*group_key).agg(*daily_aggs),
        "player_id",
    )
    columns = [from_hundredths(coalesce_zero(col("hundredths"))).alias("minutes_today")]
    player_window = Window.partitionBy("player_id").orderBy("day_number")
    for days in periods:
        trailing_window = player_window.rangeBetween(-days, -1)
        columns.append(
            coalesce_zero(F.sum("games").over(trailing_window)).alias(f"games_{days}")
        )
        columns.append(
            from_hundredths(
                coalesce_zero(F.sum("hundredths").over(trailing_window))
            ).alias(f"minutes_{days}")
        )
    return daily_totals.withColumn("day_number", unix_date("game_date")).select(
        "player_id", "game_date", *columns
    )


def rest_curve(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Return league-wide scoring by days of rest."""
    return compute_scoring_by_rest(read_appearances(spark, data_dir, season))


def minutes_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's games and minutes in the 7 and 28 days before each game date."""
    return compute_workloads(
        read_appearances(spark, data_dir), dealer=build_stats_salter(spark, data_dir)
    )
