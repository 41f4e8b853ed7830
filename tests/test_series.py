"""Tests that sliced scans match native window functions and distribute long series across tasks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from courtline.operators.series import (
    MIN_SLICE_ROWS_SETTING,
    SeriesSpec,
    with_row_number,
    plan_slices,
    scan,
    with_cumulative_counts,
)
from courtline.operators.smoothing import with_smoothed
from tests.support import assert_same_rows, get_physical_plan, override_settings

SERIES = SeriesSpec(per="who", order=("label", "id"))


def _create_skewed_df(spark, num_rows: int, hot_key):
    """Create a DataFrame where a third of the rows have the hot key and half of those tie on the first sort column."""
    return spark.range(num_rows, numPartitions=4).select(
        "id",
        when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 97).alias("who"),
        when(col("id") % 2 == 0, 'é"\\\n')
        .when(col("id") % 5 > 0, F.hex(xxhash64("id")))
        .alias("label"),
        when(col("id") % 7 > 0, F.hash("id") % 50).alias("value"),
    )


def _build_trailing_columns(window):
    return {
        "recent": F.sum("value").over(window.rowsBetween(-32, -1)),
        "previous": lag("id").over(window),
    }


@pytest.mark.parametrize("hot_key", [5, -(2**62), None])
def test_sliced_scan_matches_native_window_functions(spark, as_if_large, hot_key):
    df = _create_skewed_df(spark, 6000, hot_key)
    assert len(plan_slices(df, SERIES).cuts) > 5
    actual_df = scan(
        df,
        SERIES,
        trailing=_build_trailing_columns,
        lookback=32,
        running={"so_far": col("value")},
        totals={"length": lit(1)},
    )
    window = Window.partitionBy("who").orderBy("label", "id")
    expected_columns = {
        **_build_trailing_columns(window),
        "so_far": F.sum(coalesce("value", lit(0))).over(window),
        "length": count("*").over(Window.partitionBy("who")),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))


@pytest.mark.parametrize("series", [SERIES, SeriesSpec(order=("label", "id"))])
def test_long_series_is_split_across_partitions(spark, series):
    df = _create_skewed_df(spark, 90_000, 5).repartition("who")
    settings = {
        MIN_SLICE_ROWS_SETTING: "512",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, {**settings, "spark.sql.shuffle.partitions": "32"}):
        partition_sizes_df = (
            with_row_number(df, series, "place")
            .groupBy(spark_partition_id())
            .agg(count_if(col("place") > 0))
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 90_000 / 8


def test_unskewed_series_are_scanned_with_one_shuffle(spark):
    df = spark.range(100_000).withColumns(
        {"who": col("id") % 1000, "label": col("id") % 7}
    )
    assert (
        get_physical_plan(with_row_number(df, SERIES, "place")).count("Exchange") == 1
    )


def test_plan_slices_reads_input_once(spark, as_if_large):
    df = _create_skewed_df(spark, 6000, 5)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert plan_slices(df.mapInArrow(count_rows, df.schema), SERIES).cuts
    assert rows_read.value == 6000


def test_slice_size_grows_to_fit_long_lookback(spark, as_if_large):
    df = _create_skewed_df(spark, 6000, 5)
    lagged_id = lag("id", 300)
    actual_df = scan(
        df,
        SERIES,
        trailing=lambda window: {"far_back": lagged_id.over(window)},
        lookback=300,
    )
    expected_column = lagged_id.over(Window.partitionBy("who").orderBy("label", "id"))
    assert plan_slices(df, SERIES, lookback=300).cuts
    assert_same_rows(actual_df, df.withColumn("far_back", expected_column))


def test_cumulative_counts_include_ties(spark, as_if_large):
    df = _create_skewed_df(spark, 3000, 5).dropna(subset=["label"])
    expected_columns = {
        "rows_at_most": count("*").over(Window.partitionBy("who").orderBy("label")),
        "group_rows": count("*").over(Window.partitionBy("who")),
    }
    assert_same_rows(
        with_cumulative_counts(df, "who", "label").select(
            *df.columns, *expected_columns
        ),
        df.withColumns(expected_columns),
    )


@pytest.mark.parametrize("span", [2, 10, 200])
def test_smoothing_matches_pandas_ewm_across_blocks(spark, as_if_large, span):
    df = _create_skewed_df(spark, 15_000, 5).dropna()
    pdf = df.toArrow().to_pandas().sort_values(["label", "id"])
    ewma = pdf.groupby("who").value.transform(
        lambda values: values.ewm(span=span, adjust=False).mean()
    )
    expected = pd.DataFrame(
        {"id": pdf.id, "before": ewma.groupby(pdf.who).shift(), "after": ewma}
    )
    smoothed_df = with_smoothed(df, SERIES, "value", span)
    assert_same_rows(
        smoothed_df.select("id", "smoothed_before", "smoothed_after"), expected
    )
