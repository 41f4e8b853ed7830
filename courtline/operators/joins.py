"""Lookup joins that let adaptive execution split skewed partitions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

# A hash table with this many rows of a few key and numeric columns takes about 32 MB.
MAX_BROADCAST_KEYS = 500_000

_ROWS_PER_PARTITION = 500_000


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    key: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, unmaterialized aggregate that has one row per key.

    Spark cannot predict an aggregate's size, so callers can pass ``key_count`` if they know it,
    and the summary is broadcast if it is at most ``MAX_BROADCAST_KEYS``. Otherwise the summary is
    rebalanced: Spark splits a skewed join only if both sides come directly from a shuffle, and an
    aggregate on the join key needs no further shuffle, which would leave a hot key in one task.
    """
    can_broadcast = key_count is not None and key_count <= MAX_BROADCAST_KEYS
    return rows.join(
        broadcast(summary_df) if can_broadcast else summary_df.hint("rebalance"),
        list(key),
    )


@contextmanager
def cache_partitioned(
    df: DataFrame, key: Sequence[str], rows: int
) -> Iterator[DataFrame]:
    """Cache a stored table, partitioned and sorted by ``key``, for reuse across iterations.

    ``rows`` is the table's row count. A join on ``key`` then shuffles only the other side. Lost
    partitions are recomputed from the stored table.
    """
    num_partitions = max(rows // _ROWS_PER_PARTITION, 1) + 1
    cached_df = (
        df.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window but without holding a whole group in one task."""
    summary_df = rows.groupBy(*key).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    return join_summary(rows, summary_df, key)


def with_membership(
    rows: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether each row's ``key`` exists in ``parent_df``, whose keys must be unique."""
    parent_keys_df = parent_df.select(key, lit(True).alias(flag_col))
    return rows.join(parent_keys_df, key, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def with_is_new(current_df: DataFrame, previous_df: DataFrame, key: str) -> DataFrame:
    """Add ``is_new``, which is true for rows whose ``key`` is not in the previous snapshot of the table."""
    return with_membership(current_df, previous_df, key, "is_new").withColumn(
        "is_new", ~col("is_new")
    )
