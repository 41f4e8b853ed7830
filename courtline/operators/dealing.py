"""Repartition and join large tables with a bounded number of rows per task.

Spark sizes tasks and broadcasts by compressed bytes. Box scores compress so well that a scan task
ends up sorting or aggregating millions of rows, and a table of a few MB becomes a hash table of
hundreds of MB. This module uses row counts instead, which for a full Parquet table only requires
reading the footers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from courtline.functions.conditions import null_safe_isin

ROWS_PER_TASK_CONF = "spark.courtline.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000

# A table that needs at most this many tasks is small enough to process in one task or to broadcast.
_TASK_COUNT_THRESHOLD = 4
_SAMPLES_PER_TASK = 200
# Salt buckets are hashed to tasks, so an even distribution needs many more buckets than tasks.
_BUCKETS_PER_TASK = 16
_BUCKET_COLUMN = "_lane"
# Maximum number of 64-bit words (one per row) in the Bloom filter, regardless of the number of keys.
_FILTER_WORDS = 500_000


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks for ``row_count`` rows, or ``None`` if the input is small enough to let Spark decide."""
    num_tasks = row_count // _get_rows_per_task(spark) + 1
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks > _TASK_COUNT_THRESHOLD
        else None
    )


def _task_count_for_table(df: DataFrame) -> int:
    return df.count() // _get_rows_per_task(df.sparkSession) + 1


@dataclass(frozen=True)
class Partitioner:
    """Repartitions a stored ``source`` table, whose first column is its row id, or DataFrames derived from it."""

    source: DataFrame | None
    tasks: int

    @classmethod
    def of(cls, source: DataFrame) -> Partitioner:
        return cls(source, _task_count_for_table(source))

    def deal(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition by ``key_cols``. Adaptive execution may coalesce partitions only if the task count is small."""
        return (
            df.repartition(self.tasks, *key_cols)
            if self.tasks > _TASK_COUNT_THRESHOLD
            else df.repartition(*key_cols)
        )

    def deal_and_join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to ``lookup_df``, co-partitioning both sides by ``key`` if the source is large."""
        if self.tasks <= _TASK_COUNT_THRESHOLD:
            return df.join(lookup_df, key, how)
        return self._join_in_lanes(
            df, lookup_df, key, how, _task_count_for_table(lookup_df)
        )

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`deal_and_join` for a pre-partitioned ``df``, which is shuffled only if ``lookup_df`` is also large."""
        if self.tasks <= _TASK_COUNT_THRESHOLD:
            return df.join(lookup_df, key, how)
        lookup_tasks = _task_count_for_table(lookup_df)
        if lookup_tasks <= _TASK_COUNT_THRESHOLD:
            return df.join(broadcast(lookup_df), key, how)
        return self._join_in_lanes(df, lookup_df, key, how, lookup_tasks)

    def sift(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Pre-filter a large input before a join shuffle, dropping most rows whose ``key`` is not in ``lookup_df``.

        Uses a broadcast Bloom filter in which each key sets one bit, so there are no false negatives.
        """
        if self.tasks <= _TASK_COUNT_THRESHOLD:
            return df
        word = pmod(shiftright(xxhash64(key), 6), lit(_FILTER_WORDS))
        bit = pmod(xxhash64(key), lit(64))
        mask = call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
        bloom_filter_df = lookup_df.groupBy(word.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_match = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
        return df.join(broadcast(bloom_filter_df), might_match, "left_semi")

    def deal_in_lanes(self, df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
        """Like :meth:`deal`, but salt skewed keys. Return the DataFrame and its partitioning columns."""
        if self.tasks > _TASK_COUNT_THRESHOLD and (skewed_keys := self._crowded(key)):
            salt = self._lane(null_safe_isin(col(key), skewed_keys), self.tasks)
            return self.deal(
                df.withColumn(_BUCKET_COLUMN, salt), key, _BUCKET_COLUMN
            ), [key, _BUCKET_COLUMN]
        return self.deal(df, key), [key]

    def totals(
        self,
        df: DataFrame,
        key: str,
        group_cols: Sequence[str],
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Aggregate ``sums`` and ``maxima``, grouped by ``key`` and ``group_cols``.

        For a large source the result is partitioned by ``key``, so downstream per-key tasks stay bounded in size.
        """
        agg_specs = [(F.sum, *item) for item in sums.items()] + [
            (F.max, *item) for item in (maxima or {}).items()
        ]
        agg_exprs = [agg_fn(value).alias(name) for agg_fn, name, value in agg_specs]
        if self.tasks <= _TASK_COUNT_THRESHOLD:
            return df.groupBy(key, *group_cols).agg(*agg_exprs)
        partitioned_df, partition_cols = self.deal_in_lanes(df, key)
        partial_df = partitioned_df.groupBy(*partition_cols, *group_cols).agg(
            *agg_exprs
        )
        if partition_cols == [key]:
            return partial_df
        return (
            self.deal(partial_df, key)
            .groupBy(key, *group_cols)
            .agg(*[agg_fn(name).alias(name) for agg_fn, name, _ in agg_specs])
        )

    def _lane(self, is_skewed: Column, num_buckets: int) -> Column:
        return when(
            is_skewed,
            pmod(xxhash64(self.source.columns[0]), lit(num_buckets)).cast("int"),
        ).otherwise(0)

    def _crowded(self, key: str) -> list:
        """Sample the source for skewed keys. Each fills a task on its own, so the task count bounds their number."""
        rows_per_task = _get_rows_per_task(self.source.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        counts_df = (
            self.source.select(key)
            .sample(fraction=fraction, seed=0)
            .groupBy(key)
            .count()
        )
        return [
            row[key]
            for row in counts_df.filter(
                col("count") > fraction * rows_per_task
            ).collect()
        ]

    def _join_in_lanes(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str, lookup_tasks: int
    ) -> DataFrame:
        """Run a shuffle hash join (no sort), salting skewed keys and replicating their lookup rows to every bucket."""
        num_tasks = max(self.tasks, lookup_tasks)
        join_cols = [key]
        if skewed_keys := self._crowded(key):
            is_skewed = null_safe_isin(col(key), skewed_keys)
            join_cols = [key, _BUCKET_COLUMN]
            num_buckets = num_tasks * _BUCKETS_PER_TASK
            max_salt = when(is_skewed, num_buckets - 1).otherwise(0)
            df = df.withColumn(_BUCKET_COLUMN, self._lane(is_skewed, num_buckets))
            lookup_df = lookup_df.withColumn(
                _BUCKET_COLUMN, explode(sequence(lit(0), max_salt))
            )
        build_df = lookup_df.repartition(num_tasks, *join_cols).hint("shuffle_hash")
        return (
            df.repartition(num_tasks, *join_cols)
            .join(build_df, join_cols, how)
            .drop(_BUCKET_COLUMN)
        )


# For inputs with an unknown row count: leaves task sizing to Spark.
NOOP_PARTITIONER = Partitioner(None, 1)
