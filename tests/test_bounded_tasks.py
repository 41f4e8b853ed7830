"""Check that task counts for large inputs depend on row count rather than the session's shuffle partitions."""

from __future__ import annotations

import csv
import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    spark_partition_id,
    when,
)

from courtline import jobs
from courtline.model.features import build_features
from courtline.model.periods import prepare_training_data
from courtline.operators.dealing import ROWS_PER_TASK_CONF, Partitioner
from courtline.operators.series import (
    MIN_SLICE_ROWS_SETTING,
    SeriesSpec,
    with_row_number,
)
from courtline.ratings import adjusted
from courtline.reports.history import summarize_history
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_appearances, build_stats_salter
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_data_files,
    get_physical_plan,
    override_settings,
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with override_settings(spark, {ROWS_PER_TASK_CONF: "50"}):
        yield


def _find_implicit_shuffles(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "Exchange hash" in line and "REPARTITION_BY_NUM" not in line
    ]


@pytest.mark.parametrize("series", [1, 400])
def test_series_are_sorted_in_bounded_partitions(spark, series):
    df = spark.range(1600, numPartitions=2).withColumn("key", col("id") % series)
    with override_settings(spark, {MIN_SLICE_ROWS_SETTING: "8"}):
        numbered_df = with_row_number(df, SeriesSpec(("id",), per="key"), "number")
    is_correct = col("number") == floor(col("id") / series) + 1
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(is_correct))
        .collect()
    )
    assert sum(correct_count for _, _, correct_count in partition_stats) == 1600
    assert max(row_count for _, row_count, _ in partition_stats) < 150


def test_extract_is_sorted_in_bounded_partitions(spark, messy_dir, tmp_path):
    extract_df = jobs.player_game_extract(spark, messy_dir, out_dir=str(tmp_path))
    assert_matches_sql(extract_df, messy_dir, "player_game_extract")
    sort_keys = []
    for path in sorted(snapshot_data_files(tmp_path)):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            rows = list(csv.DictReader(csv_file))
        assert len(rows) < 100
        sort_keys += [
            (
                int(row["player_id"]),
                row["game_date"],
                row["game_id"],
                int(row["stat_id"]),
            )
            for row in rows
        ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_derived_features_are_recomputed_exactly_without_being_stored(spark, messy_dir):
    features_df = build_features(read_appearances(spark, messy_dir))
    training_df = prepare_training_data(features_df).rows
    assert "hot_cold_diff" not in pq.read_schema(training_df.inputFiles()[0]).names
    assert_same_rows(training_df, features_df.select(*training_df.columns), tolerance=0)


@pytest.mark.parametrize("crowded", [7, None])
def test_skewed_key_aggregates_are_merged_across_salt_buckets(spark, crowded):
    key = when(col("id") % 2 == 0, lit(crowded)).otherwise(col("id"))
    df = spark.range(400, numPartitions=2).withColumns(
        {"key": key, "part": col("id") % 3}
    )
    totals_df = Partitioner.of(df).totals(
        df, "key", ["part"], {"rows": lit(1)}, {"last": col("id")}
    )
    assert_same_rows(totals_df, df.groupBy("key", "part").agg(count("*"), F.max("id")))


def test_player_vs_opponent_has_no_joins_or_implicit_shuffles(spark, messy_dir):
    result_df = jobs.player_vs_opponent(spark, messy_dir)
    assert "Join" not in get_physical_plan(result_df)
    assert not _find_implicit_shuffles(get_physical_plan(result_df))


def test_rollup_counts_distinct_players_in_bounded_partitions(spark, messy_dir):
    shuffles = _find_implicit_shuffles(
        get_physical_plan(jobs.scoring_rollup(spark, messy_dir))
    )
    assert len(shuffles) == 1 and "player_id" not in shuffles[0]


def test_workloads_are_aggregated_and_sorted_in_bounded_partitions(spark, messy_dir):
    assert not _find_implicit_shuffles(
        get_physical_plan(jobs.minutes_workload(spark, messy_dir))
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(5000).withColumn(
        "key", when(col("id") > 0, col("id").cast("string"))
    )
    lookup_df = df.filter(col("id") % 10 == 1).select("key")
    retained_ids = {
        row.id for row in Partitioner.of(df).sift(df, lookup_df, "key").collect()
    }
    assert retained_ids >= set(range(1, 5000, 10)) and len(retained_ids) < 510


def test_single_season_is_prefiltered_before_shuffle(spark, messy_dir):
    all_seasons_df = read_appearances(spark, messy_dir)
    latest_season = all_seasons_df.agg(F.max("season")).first()[0]
    season_df = read_appearances(spark, messy_dir, latest_season)
    assert "LeftSemi" in get_physical_plan(season_df)
    assert_same_rows(season_df, all_seasons_df.filter(col("season") == latest_season))


def test_control_totals_count_players_in_bounded_partitions_without_expand(
    spark, messy_dir
):
    plan = get_physical_plan(jobs.publish_season_folders(spark, messy_dir))
    assert "Expand" not in plan and not any(
        "player_id" in shuffle for shuffle in _find_implicit_shuffles(plan)
    )


def test_adjusted_scoring_iteration_is_unchanged_by_bounded_partitions(
    spark, messy_dir, monkeypatch
):
    def run_single_iteration(unknowns, step):
        return materialize(step(unknowns.withColumn("value", lit(0.0))))

    monkeypatch.setattr(adjusted, "solve_fixed_point", run_single_iteration)
    result_df = jobs.opponent_adjusted_scoring(spark, messy_dir)
    assert not _find_implicit_shuffles(get_physical_plan(result_df))
    with override_settings(spark, {ROWS_PER_TASK_CONF: "500000"}):
        assert_same_rows(result_df, jobs.opponent_adjusted_scoring(spark, messy_dir))


def test_histories_are_summarized_in_bounded_partitions(spark, messy_dir):
    appearances_df = read_appearances(spark, messy_dir)
    summaries_df = summarize_history(
        appearances_df, dealer=build_stats_salter(spark, messy_dir)
    )
    assert not _find_implicit_shuffles(get_physical_plan(summaries_df))
    assert_same_rows(summaries_df, summarize_history(appearances_df))
