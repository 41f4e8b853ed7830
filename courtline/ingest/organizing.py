"""Partition and cluster stored player stats so that season and player lookups avoid a full scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from courtline.functions.names import safe_partition_name
from courtline.operators.dealing import Partitioner
from courtline.reports.dashboard import resolve_player_name
from courtline.reports.history import PLAYER_GAME_SERIES
from courtline.session import get_shuffle_partitions
from courtline.sources.feeds import SEASON
from courtline.sources.layout import UNKNOWN_SEASON
from courtline.sources.schemas import STORED_TABLES
from courtline.sources.season_folders import SEASON_PARTITION_COL
from courtline.sources.store import TableStore, open_store
from courtline.sources.tables import read_appearances, read_season

_STATS = "player_game_stats"

# A player lookup reads one file per season, so data skipping needs many more files than seasons.
_MIN_RANGES = 64


def _join_stats_to_games(store: TableStore, games: DataFrame) -> DataFrame:
    """Left join stats to games on ``game_id``. Game columns are null for unmatched rows."""
    stats = store.read(_STATS)
    return Partitioner.of(stats).deal_and_join(stats, games, "game_id", "left")


def partition_stats(store: TableStore) -> None:
    """Rewrite the stats table partitioned by season and range-clustered by player.

    This enables partition pruning by season and data skipping by player using file footer statistics.
    The range key includes ``stat_id``, so the skewed shared player ID can span as many files as needed.
    """
    seasons = store.read("games").select(
        "game_id", safe_partition_name(col("season")).alias(SEASON_PARTITION_COL)
    )
    stats_with_season = _join_stats_to_games(store, seasons).fillna(
        {SEASON_PARTITION_COL: UNKNOWN_SEASON}
    )
    sort_cols = (SEASON_PARTITION_COL, "player_id", "stat_id")
    num_partitions = max(get_shuffle_partitions(store.spark), _MIN_RANGES)
    clustered_df = stats_with_season.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    store.replace_in_folders(_STATS, clustered_df, SEASON_PARTITION_COL)


def season_stats(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    """Return all player stats for one season, joined to their games."""
    stats, _, games = read_season(spark, data_dir, season)
    return stats.join(games, "game_id")


def player_stats(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the appearances matching an exact player name, newest first."""
    return read_appearances(spark, data_dir, name=name).orderBy(
        *map(desc, PLAYER_GAME_SERIES.order)
    )


def organize_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    season: str = SEASON,
    name: str | None = None,
) -> DataFrame:
    """Partition stats by season, cluster by player, and return the union of full-table, season and player lookups."""
    store = open_store(spark, data_dir, store_dir, _STATS, "players", "games")
    partition_stats(store)
    lookups = {
        "all": _join_stats_to_games(store, store.read("games")),
        "season": season_stats(spark, store.root, season),
        "player": player_stats(
            spark, store.root, resolve_player_name(store.read("players"), name)
        ),
    }
    output_cols = (*STORED_TABLES[_STATS].names, "season", "game_date")
    labeled_dfs = [
        df.select(lit(label).alias("lookup_name"), *output_cols)
        for label, df in lookups.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
