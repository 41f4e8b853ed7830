"""Approximate distinct counts of active players over any period, from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    unix_date,
)

from courtline.sources.tables import read_appearances
from courtline.sources.versions import JobOutputs

# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def build_daily_sketches(appearances: DataFrame) -> DataFrame:
    return appearances.groupBy("game_date").agg(
        count("*").alias("appearances"),
        hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union discards the running estimate, which depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_active_players(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct players on each date, over the trailing ``days`` including it, and cumulatively.

    The windows process one sketch per date, so their size is bounded by the number of dates.
    """
    date_window = Window.orderBy("day_number")
    merged_sketch = hll_union_agg("players")
    windowed = sketches.withColumn("day_number", unix_date("game_date")).withColumns(
        {
            "lately": merged_sketch.over(date_window.rangeBetween(1 - days, 0)),
            "so_far": merged_sketch.over(
                date_window.rangeBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    return windowed.select(
        "game_date",
        "appearances",
        _estimate_cardinality(col("players")).alias("players_day"),
        _estimate_cardinality(col("lately")).alias(f"players_{days}_days"),
        _estimate_cardinality(col("so_far")).alias("players_so_far"),
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, *, days: int = 30, out_dir: str | None = None
) -> DataFrame:
    """Write one player sketch per date, then estimate active players from the stored sketches."""
    sketch_output = JobOutputs.at(spark, out_dir)["daily_player_sketches"]
    return estimate_active_players(
        sketch_output.replace(build_daily_sketches(read_appearances(spark, data_dir))),
        days,
    )
