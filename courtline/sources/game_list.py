"""Landing zone for the game list: JSON Lines files partitioned by season and league."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from courtline.functions.names import safe_partition_name
from courtline.functions.parsing import (
    count_or_null,
    is_away_matchup,
    is_home_matchup,
    parse_iso_date,
)
from courtline.sources.feeds import LEAGUE_ID, SEASON
from courtline.sources.schemas import FEEDS, TEXT, extend_schema
from courtline.sources.tables import read_table
from courtline.sources.versions import JobOutputs, VersionedFolder

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = {"season_folder": "season", "league_folder": "league_id"}
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_game_list(game_list: DataFrame, folder: VersionedFolder) -> None:
    """Write the game list as a new version that replaces the current one."""
    with_partition_columns = game_list.withColumns(
        {
            name: safe_partition_name(col(source))
            for name, source in _PARTITION_COLUMNS.items()
        }
    )
    with folder.next_version() as path:
        with_partition_columns.write.options(**_JSON_OPTIONS).partitionBy(
            *_PARTITION_COLUMNS
        ).json(path)


def read_game_list(folder: VersionedFolder, season: str, league_id: str) -> DataFrame:
    """Read all game types for one season and league, using partition pruning to skip other files."""
    landed_schema = extend_schema(
        FEEDS["game_feed"], **dict.fromkeys(_PARTITION_COLUMNS, TEXT)
    )
    game_list = (
        folder.spark.read.schema(landed_schema)
        .options(**_JSON_OPTIONS)
        .json(folder.current())
    )
    for name, partition_value in zip(
        _PARTITION_COLUMNS, (season, league_id), strict=True
    ):
        game_list = game_list.filter(
            col(name) == safe_partition_name(lit(partition_value))
        )
    return game_list.drop(*_PARTITION_COLUMNS)


def cast_game_list(game_list: DataFrame) -> DataFrame:
    """Cast the game list to typed columns without validation; invalid and duplicate games are kept."""
    return game_list.select(
        "src_seq",
        "league_id",
        "game_id",
        "team_id",
        parse_iso_date(col("game_date")).alias("game_date"),
        count_or_null(col("pts")).alias("score"),
        is_home_matchup(col("matchup")).alias("is_home"),
        is_away_matchup(col("matchup")).alias("is_away"),
    )


def scan_game_list(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the game list partitioned by season and league, and return the requested partition as typed rows."""
    folder = JobOutputs.at(spark, out_dir)["game_list"]
    land_game_list(read_table(spark, data_dir, "game_feed"), folder)
    game_list = read_game_list(folder, season, league_id)
    log.info(
        "Season %s lists %d games.",
        season,
        game_list.agg(count_distinct("game_id")).first()[0],
    )
    return cast_game_list(game_list)
