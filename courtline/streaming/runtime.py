"""Shared streaming infrastructure: landing directories, checkpointing and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from courtline.session import map_concurrently, temporary_defaults
from courtline.sources.schemas import SCHEMAS
from courtline.sources.scratch import new_scratch_path
from courtline.sources.versions import JobOutputs

REPLAY_BATCHES = 3

# By default Spark ignores files a week older than the newest one, which can skip moved or restored files.
_NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "1000000d"}

# Use RocksDB to keep state on disk, since it grows with the feeds. No stream here emits output on
# a timer, so no-data micro-batches are unnecessary.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Unload state stores so that they do not retain native memory after an availableNow run stops.
_CATCH_UP_SETTINGS = {
    **_STREAM_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


class FeedStream(ABC):
    """A stream from Parquet files in ``<landing_dir>/<feed>`` to tables in ``out_dir``.

    Checkpoints are also stored in ``out_dir``, so restarting with the same directories resumes the
    stream. Spark may then reprocess the last batch, so :meth:`write_batch` must be idempotent.
    A backlog is processed in batches of about ``max_batch_bytes`` per feed.
    """

    name: str
    max_batch_bytes: int | None = 64 * 2**30

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str | None = None,
        out_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir or new_scratch_path(spark, "landing")
        self.outputs = JobOutputs.at(spark, out_dir)

    def arrivals(self, feed: str) -> DataFrame:
        return self._files_in(f"{self.landing_dir}/{feed}", feed)

    def _files_in(self, path: str, feed: str) -> DataFrame:
        limit_options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return (
            self.spark.readStream.schema(SCHEMAS[feed])
            .options(**_NO_FILE_EXPIRY_OPTIONS, **limit_options)
            .parquet(path)
        )

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stream's output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the stream's main output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``; without one, process available data and stop."""
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.outputs.root}/progress/{self.name}")
            .foreachBatch(self.write_batch)
        )
        with temporary_defaults(
            self.spark, _STREAM_SETTINGS if every else _CATCH_UP_SETTINGS
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def land(self, feed: str, df: DataFrame) -> None:
        df.select(*SCHEMAS[feed].names).write.mode("append").parquet(
            f"{self.landing_dir}/{feed}"
        )

    def replay(
        self,
        feeds: Mapping[str, DataFrame],
        order_col: Column,
        batches: int = REPLAY_BATCHES,
    ) -> DataFrame:
        """Replay stored feeds in batches of ascending ``order_col``, restarting the query for each batch.

        Adaptive query execution cannot coalesce state partitions, so their count is derived from
        the size of the feeds unless the session sets it explicitly.
        """
        input_partitions = sum(df.rdd.getNumPartitions() for df in feeds.values())
        state_partitions = max(
            input_partitions, self.spark.sparkContext.defaultParallelism
        )
        batches_per_feed = map_concurrently(
            self.spark,
            lambda df: _split_into_batches(df, order_col, batches),
            feeds.values(),
        )
        for batch_dfs in zip(*batches_per_feed, strict=True):
            map_concurrently(
                self.spark,
                lambda feed_batch: self.land(*feed_batch),
                zip(feeds, batch_dfs, strict=True),
            )
            with temporary_defaults(
                self.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
            ):
                self.catch_up()
        return self.result()


def _split_into_batches(
    df: DataFrame, order_col: Column, batches: int
) -> list[DataFrame]:
    """Split rows into consecutive ranges of similar size. Rows with equal ``order_col`` share a batch."""
    if batches == 1:
        return [df]
    fractions = [i / batches for i in range(1, batches)]
    # Collect the bounds as strings to avoid converting timestamps through the driver's time zone.
    quantiles = df.agg(
        percentile_approx(order_col, fractions, 100).cast("array<string>")
    ).first()[0]
    order_type = df.select(order_col).schema[0].dataType
    bounds = [
        lit(bound).cast(order_type) for bound in quantiles or [None] * len(fractions)
    ]
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(condition)
        for condition in (order_col <= bounds[0], *inner_ranges, order_col > bounds[-1])
    ]
