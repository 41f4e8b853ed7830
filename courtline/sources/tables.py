"""Readers for tables and feeds by name, and the base join used by most reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtline.operators.dealing import Partitioner
from courtline.sources.layout import build_season_path_filter, read_folder
from courtline.sources.versions import VersionedFolder

# Maximum number of keys pushed down as an IN filter, which lets a scan skip non-matching files and pages.
MAX_PUSHED_KEYS = 1000


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's current path in a store, falling back to ``<name>.parquet`` in a plain directory."""
    return (
        VersionedFolder(spark, f"{data_dir}/{name}").find_current()
        or f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table or a feed with its declared schema."""
    return read_folder(spark, resolve_table_path(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def join_appearances(
    stats: DataFrame, players: DataFrame, games: DataFrame
) -> DataFrame:
    """Return *appearances*: stats rows inner-joined to players and games, with the columns of all three.

    Duplicate rows are preserved. ``team_id`` is the player's single stored team, which may differ
    from the team they played for in that game. Large stats inputs are repartitioned by game to
    balance downstream tasks. Players are broadcast only if the table is small enough.
    """
    partitioner = Partitioner.of(stats)
    return partitioner.look_up(
        partitioner.deal_and_join(stats, games, "game_id"), players, "player_id"
    )


def read_season(
    spark: SparkSession, data_dir: str, season: str | None, name: str | None = None
) -> list[DataFrame]:
    """Read stats, players and games, optionally filtered by season and player name.

    Stats are only pre-filtered; the subsequent joins make the selection exact.
    """
    stats, players, games = read_tables(
        spark, data_dir, "player_game_stats", "players", "games"
    )
    if season is not None:
        stats = stats.where(build_season_path_filter(season))
        games = games.where(col("season") == season)
    if name is not None:
        players = players.where(col("player_name") == name)
        player_ids = [
            row.player_id
            for row in players.select("player_id").take(MAX_PUSHED_KEYS + 1)
        ]
        if len(player_ids) <= MAX_PUSHED_KEYS:
            stats = stats.where(col("player_id").isin(player_ids))
        else:
            stats = stats.join(players, "player_id", "left_semi")
    return [stats, players, games]


def read_appearances(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read appearances, optionally filtered by season and player name."""
    stats, players, games = read_season(spark, data_dir, season, name)
    if season is not None:
        stats = Partitioner.of(stats).sift(stats, games, "game_id")
    return join_appearances(stats, players, games)


def count_stats_rows(spark: SparkSession, data_dir: str) -> int:
    """Count stats rows from Parquet footers, giving an upper bound on appearances without a join."""
    return read_table(spark, data_dir, "player_game_stats").count()


def build_stats_salter(spark: SparkSession, data_dir: str) -> Partitioner:
    """Return the partitioner for the appearances in ``data_dir`` and for rows derived from them."""
    return Partitioner.of(read_table(spark, data_dir, "player_game_stats"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
