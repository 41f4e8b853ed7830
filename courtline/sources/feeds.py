"""Raw feed filters shared by batch loads, streaming jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Default season and league for jobs.
SEASON = "2023-24"
LEAGUE_ID = "00"

# The key includes team_id because the placeholder id for unidentified players can appear on both
# teams in the same game.
LINE_KEY = ("game_id", "team_id", "player_id")


def filter_game_list(game_list: DataFrame, season: str, league_id: str) -> DataFrame:
    """Keep the game list rows for one season and league that have a non-null ``game_id``."""
    return game_list.filter(
        (col("season") == season)
        & (col("league_id") == league_id)
        & col("game_id").isNotNull()
    )


def filter_played_lines(player_lines: DataFrame) -> DataFrame:
    """Drop players who did not play (null minutes). Blank minutes and ``0:00`` count as played."""
    return player_lines.filter(col("mins").isNotNull())


def filter_attributed_lines(player_lines: DataFrame) -> DataFrame:
    """Keep the played lines with a non-null ``player_id`` and ``team_id``."""
    return filter_played_lines(player_lines).filter(
        col("player_id").isNotNull() & col("team_id").isNotNull()
    )
