"""Fixed-point solver for ``value = step(value)`` on a table with one unknown per row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    get,
    greatest,
    lit,
    transform,
)

from courtline.sources.scratch import drop_materialized, materialize_with_metrics

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000

_HISTORY_SIZE = 16
_RESTART_FACTOR = 100


def _push_history(history_col: str, latest: Column) -> Column:
    return F.slice(array_prepend(history_col, latest), 1, _HISTORY_SIZE).alias(
        history_col
    )


def _update_gram_matrix(
    gram: np.ndarray, dot_products: Sequence[float | None]
) -> np.ndarray:
    """Prepend the latest residual's dot products to the Gram matrix of the previous residuals.

    If the residual grows sharply, discard the history, as it no longer approximates the step function.
    """
    if len(gram) and dot_products[0] > _RESTART_FACTOR * gram[0, 0]:
        gram = gram[:0, :0]
    updated_gram = np.pad(gram[: _HISTORY_SIZE - 1, : _HISTORY_SIZE - 1], (1, 0))
    updated_gram[0, :] = updated_gram[:, 0] = dot_products[: len(updated_gram)]
    return updated_gram


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the combined residuals."""
    scale = np.diag(gram) ** -0.5
    normalized_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = scale * np.linalg.solve(normalized_gram, scale)
    return weights / weights.sum()


def solve_fixed_point(
    keys_df: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float = 1e-10
) -> DataFrame:
    """Starting from 0, find the ``value`` for each row of ``keys_df`` that ``step`` leaves unchanged.

    ``step`` takes and returns a DataFrame of the key columns and ``value``, and must be a contraction.
    Plain iteration can take hundreds of passes, so Anderson acceleration mixes recent results into each
    new estimate (Anderson, "Iterative procedures for nonlinear integral equations", 1965). Values and
    their history stay distributed; only a few dot products per iteration are collected to the driver.
    """
    key_cols = keys_df.columns
    empty_array = array().cast("array<double>")
    state_df = keys_df.withColumns(
        {"value": lit(0.0), "results": empty_array, "misses": empty_array}
    )
    gram = np.empty((0, 0))
    result = col("results")[0]
    residual = col("misses")[0]
    metric_exprs = {
        "worst": F.max(F.abs(residual)) / greatest(F.max(F.abs(result)), lit(1.0)),
        "products": array(
            *[F.sum(residual * get("misses", lag)) for lag in range(_HISTORY_SIZE)]
        ),
    }
    history_cols = [
        _push_history("results", col("result")),
        _push_history("misses", col("result") - col("value")),
    ]
    corrections = transform(
        "shares", lambda weight, lag: weight * (col("results")[lag] - result)
    )
    next_value = aggregate(
        corrections, result, lambda acc, correction: acc + correction
    )
    previous_dfs: list[DataFrame] = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        step_df = state_df.join(
            step(state_df.select(*key_cols, "value")).withColumnRenamed(
                "value", "result"
            ),
            key_cols,
        )
        history_df, metrics = materialize_with_metrics(
            step_df.select(*key_cols, *history_cols), **metric_exprs
        )
        drop_materialized(*previous_dfs)
        previous_dfs = [history_df]
        log.debug("Step %d moved values by at most %s.", iteration, metrics["worst"])
        if metrics["worst"] is None or metrics["worst"] <= tolerance:
            return history_df.select(*key_cols, result.alias("value"))
        gram = _update_gram_matrix(gram, metrics["products"])
        state_df = history_df.withColumn(
            "shares", lit(_solve_mixing_weights(gram))
        ).withColumn("value", next_value)
    raise ArithmeticError(f"No fixed point was found in {MAX_ITERATIONS} steps.")
