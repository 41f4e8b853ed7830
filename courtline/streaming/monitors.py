"""Feed monitoring: hourly volume and data quality metrics, and box score arrival latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    year,
)

from courtline.functions.conditions import to_indicator, coalesce_zero
from courtline.functions.parsing import (
    count_or_null,
    first_failure_reason,
    has_malformed_minutes,
)
from courtline.operators.picks import exclude_existing_keys
from courtline.session import run_concurrently
from courtline.sources.schemas import TIMESTAMP_NTZ, LONG, TEXT, schema
from courtline.sources.scratch import staged
from courtline.sources.tables import read_table
from courtline.streaming.runtime import REPLAY_BATCHES, FeedStream
from courtline.streaming.sinks import UpsertTable

LATE_AFTER_HOURS = 24

HOURLY_SCHEMA = schema(
    hour_start=TIMESTAMP_NTZ,
    delivered=LONG,
    distinct_lines=LONG,
    sat_out=LONG,
    bad_minutes=LONG,
    missing_points=LONG,
)
_SEEN_SCHEMA = schema(hour=TEXT, src_seq=LONG)
DELAY_SCHEMA = schema(
    game_id=TEXT, listed_at=TIMESTAMP_NTZ, box_score_at=TIMESTAMP_NTZ, status=TEXT
)


def _truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the hour. ``date_trunc`` would apply the session time zone."""
    parts = [extract(timestamp_col) for extract in (year, month, dayofmonth, hour)]
    return make_timestamp_ntz(*parts, lit(0), lit(0))


class FeedMonitor(FeedStream):
    """Counts the records delivered per hour, and the data quality issues among the deduplicated lines.

    Each line is counted once, however late it arrives. Duplicates share a timestamp, so a batch is
    deduplicated only against previously seen lines from the same hours.
    """

    name = "feed_monitor"

    @property
    def hours(self) -> UpsertTable:
        return UpsertTable(self.outputs["feed_hours"], HOURLY_SCHEMA, ["hour_start"])

    @property
    def seen(self) -> UpsertTable:
        return UpsertTable(self.outputs["seen_lines"], _SEEN_SCHEMA, _SEEN_SCHEMA.names)

    def changes(self) -> DataFrame:
        metric_conditions = {
            "distinct_lines": lit(True),
            "sat_out": col("mins").isNull(),
            "bad_minutes": has_malformed_minutes(col("mins")),
            "missing_points": col("mins").isNotNull()
            & count_or_null(col("pts")).isNull(),
        }
        hour_start = _truncate_to_hour("fetched_at")
        return self.arrivals("player_line_feed").select(
            hour_start.cast("string").alias("hour"),
            "src_seq",
            hour_start.alias("hour_start"),
            *[
                to_indicator(condition).alias(name)
                for name, condition in metric_conditions.items()
            ],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_lines = exclude_existing_keys(
            batch_df.distinct(),
            self.seen.read(before=batch_id, keys=batch_df),
            self.seen.key,
        )
        prev_totals = self.hours.read(before=batch_id).join(
            batch_df.select("hour_start").distinct(), "hour_start"
        )
        with staged(deduped_lines, self.spark) as new_lines:
            totals = (
                batch_df.select("hour_start", lit(1).alias("delivered"))
                .unionByName(new_lines, allowMissingColumns=True)
                .unionByName(prev_totals, allowMissingColumns=True)
                .groupBy("hour_start")
                .agg(
                    *[
                        coalesce_zero(F.sum(name)).alias(name)
                        for name in HOURLY_SCHEMA.names[1:]
                    ]
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.hours.upsert(totals, batch_id),
                lambda: self.seen.upsert(new_lines, batch_id),
            )

    def result(self) -> DataFrame:
        return self.hours.read()


class BoxScoreDelayMonitor(FeedStream):
    """Tracks when each game was first listed and when its box score first arrived.

    A single aggregation over both feeds replaces a stream-stream outer join, which would require a
    time bound between the two arrivals and would emit unmatched rows only after it expired.
    """

    name = "box_score_delay"

    @property
    def statuses(self) -> UpsertTable:
        return UpsertTable(self.outputs["box_score_status"], DELAY_SCHEMA, ["game_id"])

    def changes(self) -> DataFrame:
        listings = self.arrivals("game_feed").select(
            "game_id", col("fetched_at").alias("listed_at")
        )
        box_scores = self.arrivals("team_line_feed").select(
            "game_id", col("fetched_at").alias("box_score_at")
        )
        failure_reason = first_failure_reason(
            unlisted=col("listed_at").isNull(),
            missing=col("box_score_at").isNull(),
            late=col("box_score_at")
            > col("listed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS)),
        )
        return (
            listings.unionByName(box_scores, allowMissingColumns=True)
            .filter(col("game_id").isNotNull())
            .groupBy("game_id")
            .agg(
                F.min("listed_at").alias("listed_at"),
                F.min("box_score_at").alias("box_score_at"),
            )
            .withColumn("status", coalesce(failure_reason, lit("on_time")))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.statuses.read()


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the player line feed through the monitor, and return its hourly counts."""
    feeds = {"player_line_feed": read_table(spark, data_dir, "player_line_feed")}
    return FeedMonitor(spark).replay(feeds, col("fetched_at"), batches)


def stream_box_score_delay(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the game and team line feeds together, and return each game's box score arrival status."""
    feeds = {
        name: read_table(spark, data_dir, name)
        for name in ("game_feed", "team_line_feed")
    }
    return BoxScoreDelayMonitor(spark).replay(feeds, col("fetched_at"), batches)
