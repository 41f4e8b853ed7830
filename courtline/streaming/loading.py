"""Streaming ingestion of valid player lines, and of games once both home and away rows have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, min_by, struct, when

from courtline.functions.parsing import (
    count_or_null,
    is_away_matchup,
    is_home_matchup,
    parse_iso_date,
)
from courtline.ingest.games import typed_player_lines
from courtline.ingest.validation import played_line_problem
from courtline.operators.picks import exclude_existing_keys, first_per_key
from courtline.session import run_concurrently
from courtline.sources.feeds import (
    LEAGUE_ID,
    LINE_KEY,
    SEASON,
    filter_game_list,
    filter_played_lines,
)
from courtline.sources.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    FEEDS,
    INT,
    LONG,
    MINUTES,
    PLAYER_COUNTS,
    TEXT,
    extend_schema,
    schema,
)
from courtline.sources.tables import read_table
from courtline.streaming.runtime import REPLAY_BATCHES, FeedStream
from courtline.streaming.sinks import InsertOnlyTable

CLEAN_LINES_SCHEMA = schema(
    game_id=TEXT,
    team_id=LONG,
    player_id=LONG,
    src_seq=LONG,
    minutes_played=MINUTES,
    **dict.fromkeys(PLAYER_COUNTS, INT),
)
BAD_LINES_SCHEMA = extend_schema(FEEDS["player_line_feed"], reason=TEXT)
PAIRED_GAMES_SCHEMA = schema(
    game_id=TEXT,
    game_date=DATE,
    home_team_id=LONG,
    away_team_id=LONG,
    home_score=INT,
    away_score=INT,
    paired_at=TIMESTAMP_NTZ,
)


class PlayerLineLoader(FeedStream):
    """Appends the first valid record per line key. Quarantines only the invalid lines, not their whole game."""

    name = "player_lines"

    @property
    def lines(self) -> InsertOnlyTable:
        return InsertOnlyTable(
            self.outputs["clean_player_lines"], CLEAN_LINES_SCHEMA, LINE_KEY
        )

    @property
    def quarantine(self) -> InsertOnlyTable:
        return InsertOnlyTable(
            self.outputs["quarantine/player_lines"], BAD_LINES_SCHEMA, ["src_seq"]
        )

    def changes(self) -> DataFrame:
        return filter_played_lines(self.arrivals("player_line_feed")).withColumn(
            "reason", played_line_problem()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_lines = typed_player_lines(batch_df.filter(col("reason").isNull()))
        run_concurrently(
            self.spark,
            lambda: self.lines.insert(first_per_key(valid_lines, LINE_KEY, "src_seq")),
            lambda: self.quarantine.insert(
                batch_df.filter(col("reason").isNotNull()).distinct()
            ),
        )

    def result(self) -> DataFrame:
        return self.lines.read()


class GamePairer(FeedStream):
    """Keeps each game's first home row and first away row in state, and appends the game once both exist.

    There is no watermark, because a row that arrives days late must still be matched.
    """

    name = "games"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str | None = None,
        out_dir: str | None = None,
        *,
        data_dir: str,
        season: str = SEASON,
        league_id: str = LEAGUE_ID,
    ) -> None:
        super().__init__(spark, landing_dir, out_dir)
        self.data_dir = data_dir
        self.season = season
        self.league_id = league_id
        self.paired = InsertOnlyTable(
            self.outputs["paired_games"], PAIRED_GAMES_SCHEMA, ["game_id"]
        )

    def changes(self) -> DataFrame:
        valid_listings = (
            filter_game_list(self.arrivals("game_feed"), self.season, self.league_id)
            .withColumns(
                {
                    "game_date": parse_iso_date(col("game_date")),
                    "score": count_or_null(col("pts")),
                }
            )
            .dropna(subset=["team_id", "game_date", "score"])
        )
        team_struct = struct("team_id", "game_date", "score", "fetched_at")
        is_home = is_home_matchup(col("matchup"))
        games = valid_listings.groupBy("game_id").agg(
            min_by(team_struct, when(is_home, col("src_seq"))).alias("home"),
            min_by(
                team_struct,
                when(~is_home & is_away_matchup(col("matchup")), col("src_seq")),
            ).alias("away"),
        )
        return games.dropna(subset=["home", "away"]).select(
            "game_id",
            "home.game_date",
            col("home.team_id").alias("home_team_id"),
            col("away.team_id").alias("away_team_id"),
            col("home.score").alias("home_score"),
            col("away.score").alias("away_score"),
            greatest("home.fetched_at", "away.fetched_at").alias("paired_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.paired.insert(
            exclude_existing_keys(
                batch_df, read_table(self.spark, self.data_dir, "games"), ["game_id"]
            )
        )

    def result(self) -> DataFrame:
        return self.paired.read()


def stream_load_player_lines(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the player line feed through the streaming loader, and return the clean lines."""
    feeds = {"player_line_feed": read_table(spark, data_dir, "player_line_feed")}
    return PlayerLineLoader(spark).replay(feeds, col("src_seq"), batches)


def stream_pair_games(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = SEASON,
    league_id: str = LEAGUE_ID,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the game list through the pairing stream, and return the games that are not stored yet."""
    pairer = GamePairer(spark, data_dir=data_dir, season=season, league_id=league_id)
    return pairer.replay(
        {"game_feed": read_table(spark, data_dir, "game_feed")}, col("src_seq"), batches
    )
