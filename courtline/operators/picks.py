"""Deduplication and top-N selection by key. Rows are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate each column separately: unlike a struct of the row, numeric columns need no sort to aggregate."""
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return df.groupBy(*key_cols).agg(
        *[
            agg_fn(col(name), sort_key).alias(name)
            for name in df.columns
            if name not in key_cols
        ]
    )


def first_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def last_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is not in ``existing_df``, which makes an append idempotent."""
    return df.join(existing_df.select(*key_cols), list(key_cols), "left_anti")


def top_n_per_group(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Keep the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark pushes the rank limit down to each map task, so each task shuffles at most ``n`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Keep the top ``n`` rows, with a 1-based rank in ``place``, without a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
