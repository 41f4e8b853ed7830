"""Model diagnostics: rule-based baselines, calibration and a bootstrap confidence interval for AUC."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    struct,
    when,
)

from courtline.functions.ratios import integer_divide
from courtline.model.features import LABEL
from courtline.model.metrics import auc, evaluate, score_ladder
from courtline.model.over_under import Training
from courtline.model.periods import read_period
from courtline.operators.series import SeriesSpec, with_row_number, scan
from courtline.session import run_concurrently
from courtline.sources.schemas import DOUBLE, LONG, schema
from courtline.sources.scratch import materialize
from courtline.sources.tables import create_small_dataframe

RESAMPLES = 500

_SCORE_BANDS = 128
_MAX_GAMES_PER_BLOCK = 2048
_MIN_BLOCKS = 8
_INTERVAL_SCHEMA = schema(
    test_rows=LONG, test_games=LONG, auc=DOUBLE, auc_low=DOUBLE, auc_high=DOUBLE
)


def evaluate_baselines(test_rows: DataFrame) -> DataFrame:
    """Evaluate two baselines: always predict under, and predict over when the rolling average is below the season's.

    The second baseline's score is rounded to nine decimals so that floating-point error does not break ties.
    """
    rules = {
        "always_under": lit(0.0),
        "cold_goes_over": F.round(-col("hot_cold_diff"), 9),
    }
    scored = test_rows.withColumns(rules).unpivot(
        LABEL, list(rules), "rule_name", "rule_score"
    )
    return evaluate(scored, "rule_name", "rule_score", threshold=0.0).drop("test_rows")


def compute_calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed over rate in equal-frequency probability bins."""
    by_probability = SeriesSpec(
        order=("probability", "stat_id"), sample_on=("stat_id",)
    )
    ranked = scan(
        scored, by_probability, running={"place": lit(1)}, totals={"rows": lit(1)}
    )
    decile = integer_divide((col("place") - 1) * num_bins, col("rows")).cast("int") + 1
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("row_count"),
        avg("probability").alias("avg_probability"),
        avg(LABEL).alias("over_share"),
    )


def _draws_in_block(
    block_id: int, block_size: int, game_count: int, resamples: int
) -> np.ndarray:
    """Return, for each resample, how many of its uniform draws over all games fall in the given block.

    Draws are allocated by recursive binomial splitting of the block range. Each split is seeded by
    its range, so all blocks derive the same multinomial sample without coordination.
    """
    draws = np.full(resamples, game_count)
    low = 0
    high = math.ceil(game_count / block_size)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (
            (middle - low)
            * block_size
            / (min(high * block_size, game_count) - low * block_size)
        )
        lower_draws = np.random.default_rng([low, high]).binomial(draws, lower_fraction)
        draws, low, high = (
            (lower_draws, low, middle)
            if block_id < middle
            else (draws - lower_draws, middle, high)
        )
    return draws


def _bootstrap_aucs(
    scored: DataFrame, bin_edges: list[float], game_count: int, resamples: int
) -> DataFrame:
    """Compute the AUC of each game-level bootstrap ``resample``. Resample 0 is the original data.

    Games are partitioned into blocks of bounded size, and each block samples its allocated draws.
    """
    num_bins = len(bin_edges) + 1
    block_size = min(math.ceil(game_count / _MIN_BLOCKS), _MAX_GAMES_PER_BLOCK)

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        game_index, ids = pd.factorize(block["game_id"], sort=True)
        block_id = int(block["block"].iloc[0])
        totals = _draws_in_block(block_id, block_size, game_count, resamples + 1)
        draws = (
            np.random.default_rng([block_id, block_id + 1])
            .multinomial(totals, [1 / len(ids)] * len(ids))
            .astype(float)
        )
        draws[0] = 1
        counts = np.zeros((2, len(ids), num_bins))
        counts[block[LABEL], game_index, block["band"]] = block["count"]
        unders, overs = (draws @ counts).reshape(2, -1)
        resample_index, bin_index = np.divmod(np.arange(overs.size), num_bins)
        return pd.DataFrame(
            {
                "resample": resample_index,
                "band": bin_index,
                "unders": unders,
                "overs": overs,
            }
        )

    bucketizer = Bucketizer(
        splits=[-math.inf, *bin_edges, math.inf],
        inputCol="probability",
        outputCol="band",
    )
    counts_per_game = materialize(
        bucketizer.transform(scored)
        .groupBy("game_id", col("band").cast("int").alias("band"), LABEL)
        .count()
        .groupBy("game_id")
        .agg(collect_list(struct("band", LABEL, "count")).alias("counts"))
    )
    histograms = (
        with_row_number(counts_per_game, SeriesSpec(order=("game_id",)), "number")
        .select(
            "game_id",
            integer_divide(col("number") - 1, lit(block_size)).alias("block"),
            inline("counts"),
        )
        .groupBy("block")
        .applyInPandas(
            resample_block, "resample long, band long, unders double, overs double"
        )
        .groupBy("resample", "band")
        .agg(F.sum("unders").alias("unders"), F.sum("overs").alias("overs"))
        .withColumn(
            "unders_so_far",
            F.sum("unders").over(Window.partitionBy("resample").orderBy("band")),
        )
    )
    return histograms.groupBy("resample").agg(auc().alias("auc"))


def auc_interval(scored: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Return the exact AUC with a 95% bootstrap confidence interval, or no rows if either class is absent.

    Whole games are resampled because rows from the same game are correlated. Scores are finely
    binned to keep each resample small; the resulting bias is measured on the original data and
    subtracted from the bounds. Sampling is seeded, so the result is reproducible.
    """
    spark = scored.sparkSession
    row_count, over_count, game_count = scored.agg(
        count("*"), count_if(col(LABEL) == 1), count_distinct("game_id")
    ).first()
    if not 0 < over_count < row_count:
        return create_small_dataframe(spark, [], _INTERVAL_SCHEMA)

    score_counts = score_ladder(scored, col("probability"))
    midrank = (
        col("overs_so_far") + col("unders_so_far") - (col("overs") + col("unders")) / 2
    )
    exact_auc, bin_starts = run_concurrently(
        spark,
        lambda: score_counts.agg(auc()).first()[0],
        score_counts.groupBy(floor(midrank * _SCORE_BANDS / row_count))
        .agg(F.min("score").alias("score"))
        .collect,
    )
    aucs = _bootstrap_aucs(
        scored, sorted(row.score for row in bin_starts), game_count, resamples
    )
    is_original = col("resample") == 0
    binning_bias = F.max(when(is_original, col("auc"))) - exact_auc
    low, high = (
        percentile(when(~is_original, col("auc")), q) - binning_bias
        for q in (0.025, 0.975)
    )
    return aucs.agg(
        lit(row_count).cast("long").alias("test_rows"),
        lit(game_count).cast("long").alias("test_games"),
        lit(exact_auc).alias("auc"),
        greatest(low, lit(0.0)).alias("auc_low"),
        least(high, lit(1.0)).alias("auc_high"),
    )


def mean_reversion_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two rule-based baselines on the test set as a benchmark for the model."""
    return evaluate_baselines(read_period(spark, data_dir).split().test.rows)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed over rate for each decile of the test set."""
    return compute_calibration(
        Training.on(read_period(spark, data_dir, "stat_id")).scored_test_rows()
    )


def auc_confidence_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = RESAMPLES
) -> DataFrame:
    """Estimate a confidence interval for the model's test AUC by bootstrapping games."""
    return auc_interval(
        Training.on(read_period(spark, data_dir, "game_id")).scored_test_rows(),
        resamples,
    )
