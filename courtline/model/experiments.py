"""Over/under model experiments: backtesting, tuning, feature ablation, per-team models and other estimators."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, trunc, when

from courtline.model.features import FEATURE_COLUMNS, LABEL, build_features
from courtline.model.fitting import (
    fit_logistic,
    fit_logistic_per_group,
    fit_ridge,
    group_margin,
)
from courtline.model.linear import log_loss, with_predictions
from courtline.model.metrics import evaluate
from courtline.model.periods import (
    Period,
    TrainTestSplit,
    prepare_training_data,
    read_period,
)
from courtline.reports.opponents import read_appearances_with_defense
from courtline.session import map_concurrently
from courtline.sources.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, schema
from courtline.sources.scratch import materialize
from courtline.sources.tables import create_small_dataframe
from courtline.sources.versions import JobOutputs

PENALTIES = (1, 100, 10_000, 1_000_000)

_DEFENSE_FEATURE = "opponent_allowed_avg"
_BACKTEST_SCHEMA = schema(
    quarter_start=DATE, train_rows=LONG, test_rows=LONG, log_loss=DOUBLE, auc=DOUBLE
)
_TUNING_SCHEMA = schema(
    penalty=INT, fit_rows=LONG, validation_rows=LONG, log_loss=DOUBLE, is_best=BOOLEAN
)
_DEFENSE_SCHEMA = schema(
    model_name=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    defense_weight=DOUBLE,
    log_loss=DOUBLE,
    auc=DOUBLE,
)


def _evaluate_candidates(
    candidates: Sequence[DataFrame], group_col: str, metadata: DataFrame
) -> DataFrame:
    """Evaluate several scored DataFrames together and join each candidate's ``metadata`` row."""
    scored = reduce(DataFrame.unionByName, candidates)
    return evaluate(scored, group_col, log_loss=log_loss(col("margin"))).join(
        metadata, group_col
    )


def run_quarterly_backtest(period: Period, min_train_rows: int = 100) -> DataFrame:
    """Evaluate each calendar quarter with a model trained on all earlier rows, if there are enough to fit one."""
    spark = period.rows.sparkSession
    starts = {
        datetime.date(day.game_date.year, (day.game_date.month - 1) // 3 * 3 + 1, 1)
        for day in period.days
    }
    train_sets = {
        start: period.until(start - datetime.timedelta(days=1))
        for start in sorted(starts)[1:]
    }
    train_sets = {
        start: train
        for start, train in train_sets.items()
        if train.row_count >= min_train_rows and train.has_both_labels
    }
    if not train_sets:
        return create_small_dataframe(spark, [], _BACKTEST_SCHEMA)

    df = period.rows.withColumn("quarter_start", trunc("game_date", "quarter"))

    def score_quarter(start: datetime.date) -> DataFrame:
        return with_predictions(
            df.filter(col("quarter_start") == start),
            fit_logistic(train_sets[start].rows),
        )

    train_sizes = [(start, train.row_count) for start, train in train_sets.items()]
    metadata = create_small_dataframe(
        spark, train_sizes, schema(quarter_start=DATE, train_rows=LONG)
    )
    return _evaluate_candidates(
        map_concurrently(spark, score_quarter, train_sets), "quarter_start", metadata
    ).select(*_BACKTEST_SCHEMA.names)


def evaluate_penalties(
    train: Period, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Evaluate each regularization penalty on a chronological validation split of the training set."""
    spark = train.rows.sparkSession
    inner_split = train.split()
    if not (inner_split.train.has_both_labels and inner_split.test.row_count):
        return create_small_dataframe(spark, [], _TUNING_SCHEMA)
    models = map_concurrently(
        spark,
        lambda penalty: fit_logistic(inner_split.train.rows, penalty=penalty),
        penalties,
    )
    losses = inner_split.test.rows.agg(
        *[avg(log_loss(model.margin())) for model in models]
    ).first()
    trials = list(zip(losses, penalties, strict=True))
    sizes = (inner_split.train.row_count, inner_split.test.row_count)
    return create_small_dataframe(
        spark,
        [
            (penalty, *sizes, loss, (loss, penalty) == min(trials))
            for loss, penalty in trials
        ],
        _TUNING_SCHEMA,
    )


def run_defense_ablation(split: TrainTestSplit) -> DataFrame:
    """Compare models with and without the opponent defense feature, imputing nulls with the training mean."""
    spark = split.train.rows.sparkSession
    if not (split.train.has_both_labels and split.test.has_both_labels):
        return create_small_dataframe(spark, [], _DEFENSE_SCHEMA)
    train_mean = split.train.rows.agg(avg(_DEFENSE_FEATURE)).first()[0] or 0.0
    train, test = (
        period.rows.fillna({_DEFENSE_FEATURE: train_mean})
        for period in (split.train, split.test)
    )
    feature_sets = {
        "base": FEATURE_COLUMNS,
        "with_defense": (*FEATURE_COLUMNS, _DEFENSE_FEATURE),
    }
    models = dict(
        map_concurrently(
            spark,
            lambda name: (name, fit_logistic(train, feature_sets[name])),
            feature_sets,
        )
    )
    metadata = create_small_dataframe(
        spark,
        [
            (name, split.train.row_count, model.weights.get(_DEFENSE_FEATURE))
            for name, model in models.items()
        ],
        schema(model_name=TEXT, train_rows=LONG, defense_weight=DOUBLE),
    )
    scored = [
        with_predictions(test, model).withColumn("model_name", lit(name))
        for name, model in models.items()
    ]
    return _evaluate_candidates(scored, "model_name", metadata).select(
        *_DEFENSE_SCHEMA.names
    )


def fit_team_models(train_rows: DataFrame, min_train_rows: int = 200) -> DataFrame:
    """Fit one model per non-null ``team_id`` that has at least ``min_train_rows`` rows and both classes."""
    eligible = (
        train_rows.dropna(subset=["team_id"])
        .groupBy("team_id")
        .agg(
            ((count("*") >= min_train_rows) & (F.min(LABEL) < F.max(LABEL))).alias(
                "is_eligible"
            )
        )
        .filter("is_eligible")
    )
    return fit_logistic_per_group(train_rows, materialize(eligible.select("team_id")))


def evaluate_team_models(
    features: DataFrame, cutoff: datetime.date | None, weights: DataFrame
) -> DataFrame:
    """Return train and test row counts and mean log loss for each team, scored with that team's model."""
    is_train = col("game_date") <= lit(cutoff)
    return (
        features.join(weights, "team_id")
        .withColumn("loss", log_loss(group_margin()))
        .groupBy("team_id")
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            avg(when(is_train, col("loss"))).alias("train_log_loss"),
            avg(when(~is_train, col("loss"))).alias("test_log_loss"),
        )
    )


def predict_points(split: TrainTestSplit) -> DataFrame:
    """Fit a ridge regression on the training set and predict points for the test set."""
    model = fit_ridge(split.train.rows, "points")
    test, prediction = (
        (split.test.rows, model.margin())
        if model
        else (split.test.rows.limit(0), lit(0.0))
    )
    return test.select(
        "stat_id",
        "player_id",
        "game_date",
        "points",
        prediction.alias("predicted_points"),
    )


def predict_with_random_forest(
    split: TrainTestSplit, num_trees: int = 20, max_depth: int = 6, num_bins: int = 24
) -> DataFrame:
    """Score the test set with a random forest, using shallow trees and large leaves because the signal is weak.

    The trees only use each value's quantile bin, so training rows are first aggregated into counts
    per bin combination. The forest is trained on these weighted rows, whose number is bounded
    regardless of the input size.
    """
    if not split.train.has_both_labels:
        return split.test.rows.limit(0).select(
            "stat_id", LABEL, lit(0.0).alias("probability")
        )
    flag_cols = ["is_home", "is_back_to_back"]
    bin_cols = {
        name: f"{name}_bin" for name in FEATURE_COLUMNS if name not in flag_cols
    }
    bucketizer = QuantileDiscretizer(
        numBuckets=num_bins,
        inputCols=list(bin_cols),
        outputCols=list(bin_cols.values()),
        relativeError=0.005,
    ).fit(split.train.rows)
    assembler = VectorAssembler(
        inputCols=[*flag_cols, *bin_cols.values()], outputCol="features"
    )
    # The cast drops the metadata that would make the trees treat bins as unordered categories.
    ordinal_bins = {name: col(name).cast("int") for name in bin_cols.values()}
    train, test = (
        bucketizer.transform(period.rows).withColumns(ordinal_bins)
        for period in (split.train, split.test)
    )
    weighted_train = materialize(
        train.groupBy(*assembler.getInputCols(), LABEL).count()
    )
    forest = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="count",
        numTrees=num_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=0.005,
        bootstrap=False,
        seed=0,
    )
    # The copy drops the training summary, which references the SparkSession and can break task serialization.
    model = forest.fit(assembler.transform(weighted_train)).copy()
    scored = model.transform(assembler.transform(test))
    return scored.select(
        "stat_id", LABEL, vector_to_array("probability")[1].alias("probability")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model, retraining it at the start of every quarter."""
    return run_quarterly_backtest(read_period(spark, data_dir))


def tune_over_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization strength with the test set held out."""
    return evaluate_penalties(read_period(spark, data_dir).split().train)


def train_with_opponent_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of adding the opponent's average points allowed as a feature."""
    features = build_features(read_appearances_with_defense(spark, data_dir))
    return run_defense_ablation(
        prepare_training_data(features, _DEFENSE_FEATURE).split()
    )


def per_team_models(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a model per team, save all weights in one table, and report each model's log loss."""
    period = read_period(spark, data_dir, "team_id")
    split = period.split()
    weights = JobOutputs.at(spark, out_dir)["team_models"].replace(
        fit_team_models(split.train.rows)
    )
    return evaluate_team_models(period.rows, split.cutoff, weights)


def points_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an over/under line for each test game by predicting the player's points."""
    return predict_points(
        read_period(spark, data_dir, "stat_id", "player_id", "points").split()
    )


def nonlinear_over_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest to check for signal that the linear model misses."""
    return predict_with_random_forest(read_period(spark, data_dir, "stat_id").split())
