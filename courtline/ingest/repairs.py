"""Repair stored player stats by removing duplicate loads and merging the scorers' corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from courtline.functions.parsing import count_or_null
from courtline.operators.joins import join_summary
from courtline.sources.feeds import filter_attributed_lines
from courtline.sources.schemas import HEADLINE_COUNTS, PLAYER_COUNTS
from courtline.sources.scratch import materialize
from courtline.sources.store import open_store
from courtline.sources.tables import read_table

_TABLE = "player_game_stats"
_DEDUP_KEY = ("game_id", "player_id")


def deduplicate_stats(stats: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``stat_id`` per game and player, adding ``copies`` and ``copies_differ``.

    Rows with a null game or player ID cannot be identified as duplicates, so they are always kept.
    """
    stat_values = struct("minutes_played", *PLAYER_COUNTS)
    fallback_key = when(
        col("game_id").isNull() | col("player_id").isNull(), col("stat_id")
    )
    deduplicated_df = stats.groupBy(*_DEDUP_KEY, fallback_key.alias("alone")).agg(
        F.min("stat_id").alias("stat_id"),
        min_by(stat_values, "stat_id").alias("kept"),
        count("*").alias("copies"),
        (F.min(stat_values) != F.max(stat_values)).alias("copies_differ"),
    )
    return deduplicated_df.select(
        "stat_id", *_DEDUP_KEY, "kept.*", "copies", "copies_differ"
    )


def detect_stat_changes(stats: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Return the stored rows that differ from the latest fetch, with their old and new values.

    Missing fetched values leave the stored values unchanged. Stored rows have no team column, so a
    player listed for multiple teams in one game cannot be matched and is skipped.
    """
    feed_stats = struct(
        *[
            count_or_null(col(raw_col)).alias(stat)
            for stat, raw_col in HEADLINE_COUNTS.items()
        ]
    )
    latest_df = (
        filter_attributed_lines(player_lines)
        .groupBy(*_DEDUP_KEY)
        .agg(
            max_by(feed_stats, "src_seq").alias("fetched"),
            (F.min("team_id") == F.max("team_id")).alias("one_team"),
        )
        .filter("one_team")
    )
    new_values = [
        coalesce(f"fetched.{stat}", stat).alias(stat) for stat in HEADLINE_COUNTS
    ]
    return (
        join_summary(stats, latest_df, _DEDUP_KEY)
        .filter(struct(*new_values) != struct(*HEADLINE_COUNTS))
        .select(
            "stat_id",
            *_DEDUP_KEY,
            *[col(stat).alias(f"old_{stat}") for stat in HEADLINE_COUNTS],
            *new_values,
        )
    )


def apply_stat_changes(stats: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full table with the changes from :func:`detect_stat_changes` applied."""
    updates = changes.select("stat_id", struct(*HEADLINE_COUNTS).alias("update"))
    updated_cols = {stat: coalesce(f"update.{stat}", stat) for stat in HEADLINE_COUNTS}
    return (
        stats.join(updates, "stat_id", "left").withColumns(updated_cols).drop("update")
    )


def remove_reloaded_stats(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored player stats, and return the retained rows with their original copy counts."""
    store = open_store(spark, data_dir, store_dir, _TABLE)
    deduplicated_df = materialize(deduplicate_stats(store.read(_TABLE)))
    store.replace(_TABLE, deduplicated_df)
    return deduplicated_df


def apply_stat_corrections(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update stored points, rebounds and assists from later fetches, and return the changed rows."""
    store = open_store(spark, data_dir, store_dir, _TABLE)
    stats = store.read(_TABLE)
    changes = materialize(
        detect_stat_changes(stats, read_table(spark, data_dir, "player_line_feed"))
    )
    if not changes.isEmpty():
        store.replace(_TABLE, apply_stat_changes(stats, changes))
    return changes
