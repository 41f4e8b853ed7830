"""Publish appearances partitioned by season, so the current season can be overwritten independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from courtline.functions.conditions import coalesce_zero
from courtline.operators.dealing import NOOP_PARTITIONER, Partitioner
from courtline.sources.schemas import DATE, LONG, STORED_TABLES, TEXT, extend_schema
from courtline.sources.season_folders import SeasonPartitions
from courtline.sources.tables import read_appearances
from courtline.sources.versions import JobOutputs

PUBLISHED_SCHEMA = extend_schema(
    STORED_TABLES["player_game_stats"],
    player_name=TEXT,
    team_id=LONG,
    game_date=DATE,
    season=TEXT,
)


def get_published_appearances(
    spark: SparkSession, out_dir: str | None
) -> SeasonPartitions:
    return SeasonPartitions(
        spark, f"{JobOutputs.at(spark, out_dir).root}/appearances", PUBLISHED_SCHEMA
    )


def compute_control_totals(
    appearances: DataFrame, partitioner: Partitioner = NOOP_PARTITIONER
) -> DataFrame:
    """Compute totals by season and date for reconciling published data with its source.

    Games and players are counted separately, as two distinct counts in one aggregation would triple the rows.
    """
    group_cols = ["season", "game_date"]
    games = appearances.groupBy(*group_cols, "game_id").agg(
        count("*").alias("rows"), F.sum("points").alias("points")
    )
    players = partitioner.deal(
        appearances.select(*group_cols, "player_id"), *group_cols, "player_id"
    ).distinct()
    combined_df = games.unionByName(players, allowMissingColumns=True)
    return combined_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("appearances"),
        count("game_id").alias("game_count"),
        count("player_id").alias("player_count"),
        coalesce_zero(F.sum("points")).alias("total_points"),
    )


def publish_season_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish appearances by season, and return control totals for all published data.

    If ``season`` is given, only that partition is overwritten. Otherwise all seasons are written, and
    the latest is then reread and overwritten, since concurrent loads may have added rows to it.
    """
    partitions = get_published_appearances(spark, out_dir)
    if season is None:
        partitions.replace_seasons(read_appearances(spark, data_dir))
        season = partitions.read().agg(F.max("season")).first()[0]
    if season is not None:
        partitions.replace_seasons(read_appearances(spark, data_dir, season))
    published_df = partitions.read()
    return compute_control_totals(published_df, Partitioner.of(published_df))
