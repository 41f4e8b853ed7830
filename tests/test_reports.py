"""Tests for report edge cases and for reports that cannot be expressed in plain SQL."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, lit, log2

from courtline import jobs
from courtline.reports.activity import estimate_active_players, build_daily_sketches
from tests.leagues import CareerBuilder, day
from tests.support import assert_same_rows, expected_frame

HOME, AWAY, FORMER_TEAM = (1, 2), (2, 1), (2, 3)


def test_diff_from_season_avg_rounds_half_up(spark, tmp_path):
    data_dir = CareerBuilder().add("A", [10] * 19 + [11]).write(tmp_path)
    assert_same_rows(
        jobs.hot_cold_players(spark, data_dir), [(1, "A", day(19), 11, 10.1, 10.1, 0.1)]
    )


def test_hot_cold_players_filters_to_latest_date_and_sorts_null_diffs_first(
    spark, tmp_path
):
    careers = (
        CareerBuilder()
        .add("Known", [1, 2, 3])
        .add("Unknown", [None] * 3)
        .add("Stopped", [0, 50])
    )
    data_dir = careers.write(tmp_path)
    assert [
        row.player_name for row in jobs.hot_cold_players(spark, data_dir).collect()
    ] == ["Unknown", "Known"]
    assert jobs.player_form_summary(spark, data_dir).count() == 3


def test_home_away_splits_handles_thresholds_duplicate_names_and_ties(spark, tmp_path):
    careers = (
        CareerBuilder()
        .add("Short", [9] * 49)
        .add("Never home", [9] * 50, teams=[AWAY] * 49 + [FORMER_TEAM])
    )
    careers.add("Twin", [30] * 25).add("Twin", [10] * 25, teams=[AWAY] * 25)
    matchups = [HOME] * 30 + [AWAY] * 30
    careers.add("Tie B", [0, 0, 1] * 10 + [0] * 30, teams=matchups).add(
        "Tie A", [1, 1, 2] * 10 + [1] * 30, teams=matchups
    )
    expected = [
        (1, "Never home", 50, None, 9.0, 0, 49),
        (2, "Twin", 50, 30.0, 10.0, 25, 25),
        (3, "Tie A", 60, 1.3, 1.0, 30, 30),
        (4, "Tie B", 60, 0.3, 0.0, 30, 30),
    ]
    assert_same_rows(jobs.home_away_splits(spark, careers.write(tmp_path)), expected)


def test_rest_days_effect_handles_thresholds_and_same_day_games_and_sorts_null_diffs_last(
    spark, tmp_path
):
    careers = CareerBuilder().add("Nine", [5] * 10).add("Never rested", [5] * 11)
    careers.add("Tires", [99] + [5] * 10 + [20, 99], days=[*range(11), 15, 15])
    expected = [(1, "Tires", 10, 5.0, 20.0), (2, "Never rested", 10, 5.0, None)]
    assert_same_rows(jobs.rest_days_effect(spark, careers.write(tmp_path)), expected)


def test_diff_of_exactly_two_points_is_neutral(spark, tmp_path):
    careers = CareerBuilder()
    for name, last_game_points in {
        "+2.0": 90,
        "+2.1": 92,
        "-2.0": 10,
        "-2.1": 8,
        "+0.0": 50,
    }.items():
        careers.add(name, [50] * 19 + [last_game_points])
    rows = jobs.player_form_summary(spark, careers.write(tmp_path)).collect()
    assert all(row.diff_text == row.player_name for row in rows)
    assert {row.diff_text: row.status for row in rows if row.status != "NEUTRAL"} == {
        "+2.1": "HOT",
        "-2.1": "COLD",
    }


def test_averages_span_all_seasons_unless_filtered(spark, tmp_path):
    data_dir = CareerBuilder().add("A", [10, 30], days=[0, 400]).write(tmp_path)
    assert [
        row.season_avg for row in jobs.player_timeline(spark, data_dir).collect()
    ] == [20, 20]
    assert [
        row.season_avg
        for row in jobs.player_timeline(spark, data_dir, season="2024-25").collect()
    ] == [30]


def test_player_name_is_matched_literally(spark, tmp_path):
    injection_name = "O'Neil\" OR 1=1 --"
    data_dir = (
        CareerBuilder()
        .add(injection_name, [1, 2])
        .add("Abe", [7])
        .add("Idle", [])
        .write(tmp_path)
    )
    game_log_df = jobs.player_game_log(spark, data_dir, name=injection_name).select(
        "log_number", "points"
    )
    assert_same_rows(game_log_df, [(1, 2), (2, 1)])
    assert jobs.player_game_log(spark, data_dir, name="Idle").collect() == []
    assert [
        row.player_name for row in jobs.player_game_log(spark, data_dir).collect()
    ] == ["Abe"]
    assert_same_rows(
        jobs.find_player(spark, data_dir, pattern="E$"),
        [(2, "Abe", True), (3, "Idle", False)],
    )


def test_extreme_int32_values_do_not_overflow(spark, tmp_path):
    max_int32 = 2**31 - 1
    data_dir = (
        CareerBuilder()
        .add("A", [max_int32, -max_int32] * 30, teams=[HOME, AWAY] * 30)
        .write(tmp_path)
    )
    assert jobs.home_away_splits(spark, data_dir).first().avg_points_home == max_int32
    assert jobs.hot_cold_players(spark, data_dir).first().diff_from_season_avg == 0
    assert jobs.prop_hit_rates(spark, data_dir).first().overs == 28
    assert jobs.run_saved_sql(spark, data_dir).count() == 3


def test_weighted_form_matches_pandas_ewm(spark, league_dir):
    pdf = (
        expected_frame(league_dir, "appearances")
        .dropna(subset="points")
        .astype({"points": int})
    )
    pdf = pdf.sort_values(["game_date", "game_id", "stat_id"])[
        ["stat_id", "player_id", "game_date", "points"]
    ]
    ewma = pdf.groupby("player_id").points.transform(
        lambda points: points.ewm(span=10, adjust=False).mean()
    )
    expected = pdf.assign(before=ewma.groupby(pdf.player_id).shift(), after=ewma)
    assert_same_rows(jobs.weighted_form(spark, league_dir), expected)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, league_dir):
    pdf = expected_frame(league_dir, "appearances").fillna(
        {"season": "?", "player_position": "?"}
    )
    actual = jobs.approx_stat_quantiles(spark, league_dir).fillna("?").collect()
    values_by_group = {
        (*key, stat): group_pdf[stat].dropna().astype(float)
        for key, group_pdf in pdf.groupby(["season", "player_position"])
        for stat in ("points", "minutes_played")
        if group_pdf[stat].count()
    }
    assert len(actual) == 6 * len(values_by_group)
    for *key, percentile, count, estimate in actual:
        values = values_by_group[tuple(key)]
        assert count == len(values) and estimate in set(values)
        assert (values < estimate).mean() <= (percentile + 1) / 100 and (
            values <= estimate
        ).mean() >= (percentile - 1) / 100


def test_active_player_estimates_are_within_five_percent(spark, larger_dir):
    pdf = expected_frame(larger_dir, "appearances")
    dates = pd.to_datetime(pdf.game_date)
    actual = jobs.approx_active_players(spark, larger_dir).collect()
    assert {
        row.game_date: row.appearances for row in actual
    } == pdf.game_date.value_counts().to_dict()
    for date, _, *estimates in actual:
        for window_days, estimate in zip((1, 30, 10_000), estimates, strict=True):
            exact_count = pdf.player_id[
                dates.between(
                    str(date - datetime.timedelta(window_days - 1)), str(date)
                )
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_player_estimates_ignore_duplicates_and_row_order(spark):
    unique_df = spark.range(60_000, numPartitions=1).select(
        col("id").alias("player_id"),
        date_add(lit(day(0)), floor(log2(col("id") + 1)).cast("int")),
    )
    unique_df = unique_df.toDF("player_id", "game_date")
    shuffled_df = (
        unique_df.union(unique_df)
        .repartition(5)
        .sortWithinPartitions(F.hash("player_id"))
    )
    assert_same_rows(
        *(
            estimate_active_players(build_daily_sketches(df)).drop("appearances")
            for df in (unique_df, shuffled_df)
        )
    )
