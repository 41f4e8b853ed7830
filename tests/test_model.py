"""Check fitted models and their metrics against reference computations on the same feature rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from courtline import jobs
from courtline.model.diagnostics import _draws_in_block, auc_interval
from courtline.model.drift import compute_monthly_drift
from courtline.model.experiments import predict_with_random_forest
from courtline.model.features import FEATURE_COLUMNS, LABEL
from courtline.model.periods import Period
from courtline.sources.versions import JobOutputs
from tests import brute_force
from tests.brute_force import (
    fit_logistic_weights,
    mean_log_loss,
    pairwise_auc,
    predict_probabilities,
)
from tests.leagues import CareerBuilder, day
from tests.support import assert_same_rows, expected_records


@pytest.mark.parametrize(
    "days, cutoff",
    [
        ([1, 1, 2, 5, 9], 5),
        ([3], 3),
        ([0, 5], 4),
        ([0, 0, 0, 0, 5], 1),
        ([0] * 9 + [10, 20, 30], 8),
    ],
)
def test_cutoff_is_interpolated_exactly(days, cutoff):
    daily_counts = [
        Row(game_date=day(offset), rows=days.count(offset), overs=0)
        for offset in sorted(set(days))
    ]
    assert Period(None, daily_counts).quantile(0.8) == day(cutoff)


def test_calibration_by_decile(spark, messy_dir, as_if_large):
    scored = brute_force.scored_test_rows(messy_dir).sort_values(
        ["probability", "stat_id"]
    )
    deciles = scored.groupby(10 * np.arange(len(scored)) // len(scored) + 1)
    expected = deciles.agg(
        rows=(LABEL, "size"), promised=("probability", "mean"), seen=(LABEL, "mean")
    )
    assert_same_rows(jobs.model_calibration(spark, messy_dir), expected.reset_index())


def _bootstrap_auc_interval(scored: pd.DataFrame) -> np.ndarray:
    game_codes, game_ids = pd.factorize(scored.game_id)
    is_positive = scored[LABEL].to_numpy() == 1
    probs = scored.probability.to_numpy()
    positives = np.eye(len(game_ids))[game_codes[is_positive]]
    negatives = np.eye(len(game_ids))[game_codes[~is_positive]]
    concordance = (
        positives.T
        @ (
            (np.sign(np.subtract.outer(probs[is_positive], probs[~is_positive])) + 1)
            / 2
        )
        @ negatives
    )
    weights = np.random.default_rng(1).multinomial(
        len(game_ids), [1 / len(game_ids)] * len(game_ids), 20_000
    )
    pair_counts = (weights @ positives.sum(axis=0)) * (weights @ negatives.sum(axis=0))
    return np.percentile(
        ((weights @ concordance) * weights).sum(axis=1)[pair_counts > 0]
        / pair_counts[pair_counts > 0],
        [2.5, 97.5],
    )


@pytest.mark.parametrize("games", [1, 3, 6])
def test_auc_interval_for_few_games_is_independent_of_partitioning(
    spark, sample_dir, games
):
    scored = brute_force.scored_test_rows(sample_dir)[["game_id", LABEL, "probability"]]
    scored = scored[scored.game_id.isin(sorted(set(scored.game_id))[:games])]
    low, high = _bootstrap_auc_interval(scored)
    first, second = (
        auc_interval(spark.createDataFrame(scored).repartition(num_partitions)).first()
        for num_partitions in (1, 5)
    )
    assert first == pytest.approx(second, abs=1e-12)
    assert [first.auc_low, first.auc_high] == pytest.approx(
        [low, high], abs=(high - low) / 4 + 1e-12
    )


def test_bootstrap_draws_per_block_follow_multinomial_distribution():
    block_sizes = np.array([10] * 6 + [3])
    draw_counts = np.array(
        [_draws_in_block(block, 10, 63, 20_000) for block in range(7)]
    )
    probs = block_sizes / 63
    assert (draw_counts.sum(axis=0) == 63).all()
    assert draw_counts.mean(axis=1) == pytest.approx(block_sizes, abs=0.1)
    assert np.cov(draw_counts) == pytest.approx(
        63 * (np.diag(probs) - np.outer(probs, probs)), abs=0.3
    )


def _create_features_df(spark, **columns):
    return spark.createDataFrame(
        pd.DataFrame({**dict.fromkeys(FEATURE_COLUMNS, 0), **columns})
    )


def test_random_forest_learns_nonlinear_pattern(spark):
    hot_cold_diff = np.random.default_rng(0).uniform(-4, 4, 2000)
    labels = (abs(hot_cold_diff) > 2).astype(int)
    dates = [day(i % 50) for i in range(2000)]
    features_df = _create_features_df(
        spark,
        stat_id=range(2000),
        game_date=dates,
        hot_cold_diff=hot_cold_diff,
        **{LABEL: labels},
    )
    scored = predict_with_random_forest(Period.of(features_df).split()).toPandas()
    assert pairwise_auc(scored[LABEL], scored.probability) > 0.97
    assert abs(pairwise_auc(pd.Series(labels), pd.Series(hot_cold_diff)) - 0.5) < 0.05


def test_drift_finds_max_cdf_gap_below_monthly_minimum(spark):
    train_df = _create_features_df(
        spark, game_date=day(0), days_rest=[1, 1, 2, 5], **{LABEL: 1}
    )
    test_df = _create_features_df(
        spark, game_date=day(40), days_rest=[3, 5], hot_cold_diff=1e-12, **{LABEL: 0}
    )
    drift = {
        row.feature_name: tuple(row)[1:]
        for row in compute_monthly_drift(train_df, test_df).collect()
    }
    assert drift["days_rest"] == (day(31), 4, 2, 2.25, 4.0, 0.75)
    assert (drift["hot_cold_diff"][-1], drift[LABEL][-1]) == (0, 1)


def test_per_team_models_match_independent_reference_fits(spark, league_dir, tmp_path):
    records = expected_records(league_dir, "split_features")
    expected = []
    for team_id in {record["team_id"] for record in records} - {None}:
        team_rows = pd.DataFrame(
            [record for record in records if record["team_id"] == team_id]
        )
        train, test = (
            team_rows[team_rows.split_name == "train"],
            team_rows[team_rows.split_name == "test"],
        )
        if len(train) >= 200:
            losses = [
                mean_log_loss(
                    split, predict_probabilities(split, fit_logistic_weights(train))
                )
                for split in (train, test)
            ]
            expected.append((team_id, len(train), len(test), *losses))
    assert_same_rows(
        jobs.per_team_models(spark, league_dir, out_dir=str(tmp_path)), expected
    )
    assert (
        spark.read.parquet(
            JobOutputs(spark, str(tmp_path))["team_models"].current()
        ).count()
        == len(expected)
        > 1
    )


def test_random_forest_auc_is_comparable_to_logistic_regression(spark, larger_dir):
    logistic_preds = brute_force.scored_test_rows(larger_dir)
    forest_preds = jobs.nonlinear_over_under(spark, larger_dir).toArrow().to_pandas()
    assert_same_rows(
        forest_preds[["stat_id", LABEL]], logistic_preds[["stat_id", LABEL]]
    )
    assert forest_preds.probability.between(0, 1).all()
    assert (
        pairwise_auc(forest_preds[LABEL], forest_preds.probability)
        > pairwise_auc(logistic_preds[LABEL], logistic_preds.probability) - 0.01
    )


def test_random_forest_handles_few_rows_and_constant_features(spark, tmp_path):
    data_dir = CareerBuilder().add("A", [0, 20] * 12).write(tmp_path)
    probs = [
        row.probability for row in jobs.nonlinear_over_under(spark, data_dir).collect()
    ]
    assert len(probs) == 4 and all(0 <= prob <= 1 for prob in probs)
