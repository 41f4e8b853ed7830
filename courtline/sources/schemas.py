"""Declared schemas of the stored tables and the feeds. No schema is ever inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
MINUTES = DecimalType(6, 2)
PROPORTION = DecimalType(4, 3)
MEAN = DecimalType(24, 14)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return ``base`` with the given columns appended."""
    return StructType([*base.fields, *schema(**columns).fields])


# Map each box score stat's stored column name to its feed column name.
PLAYER_COUNTS = {
    "points": "pts",
    "rebounds": "reb",
    "assists": "ast",
    "steals": "stl",
    "blocks": "blk",
    "turnovers": "tov",
    "plus_minus": "plus_minus",
}
TEAM_COUNTS = {"points": "pts", "rebounds": "reb", "assists": "ast", "turnovers": "tov"}
TEAM_PERCENTAGES = {"field_goal_pct": "fg_pct", "three_point_pct": "fg3_pct"}
HEADLINE_COUNTS = {"points": "pts", "rebounds": "reb", "assists": "ast"}

# Parent tables precede child tables, and the first column of each table is its primary key.
STORED_TABLES = {
    "teams": schema(
        team_id=LONG, team_name=TEXT, abbreviation=TEXT, conference=TEXT, division=TEXT
    ),
    "players": schema(
        player_id=LONG,
        player_name=TEXT,
        team_id=LONG,
        player_position=TEXT,
        height=TEXT,
        weight=INT,
        birth_date=DATE,
    ),
    "games": schema(
        game_id=TEXT,
        game_date=DATE,
        season=TEXT,
        home_team_id=LONG,
        away_team_id=LONG,
        home_score=INT,
        away_score=INT,
    ),
    "player_game_stats": schema(
        stat_id=LONG,
        game_id=TEXT,
        player_id=LONG,
        minutes_played=MINUTES,
        **dict.fromkeys(PLAYER_COUNTS, INT),
    ),
    "team_game_stats": schema(
        stat_id=LONG,
        game_id=TEXT,
        team_id=LONG,
        **dict.fromkeys(TEAM_COUNTS, INT),
        **dict.fromkeys(TEAM_PERCENTAGES, PROPORTION),
    ),
    "player_season_averages": schema(
        season_id=LONG,
        player_id=LONG,
        season=TEXT,
        games_played=INT,
        avg_points=MEAN,
        avg_rebounds=MEAN,
        avg_assists=MEAN,
    ),
}

# Tables populated by a season load; player_season_averages is derived from them.
LOADED_TABLES = ("teams", "players", "games", "player_game_stats", "team_game_stats")

# In every feed, src_seq is the delivery sequence number and fetched_at is the arrival timestamp.
FEEDS = {
    "team_feed": schema(src_seq=LONG, team_id=LONG, full_name=TEXT, abbreviation=TEXT),
    "roster_feed": schema(
        src_seq=LONG,
        season=TEXT,
        team_id=LONG,
        player_id=LONG,
        player_name=TEXT,
        player_position=TEXT,
        height=TEXT,
        weight=TEXT,
        birth_date=TEXT,
    ),
    "game_feed": schema(
        src_seq=LONG,
        season=TEXT,
        league_id=TEXT,
        game_id=TEXT,
        game_date=TEXT,
        matchup=TEXT,
        team_id=LONG,
        pts=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "player_line_feed": schema(
        src_seq=LONG,
        game_id=TEXT,
        team_id=LONG,
        player_id=LONG,
        player_name=TEXT,
        mins=TEXT,
        **dict.fromkeys(PLAYER_COUNTS.values(), DOUBLE),
        remark=TEXT,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "team_line_feed": schema(
        src_seq=LONG,
        game_id=TEXT,
        team_id=LONG,
        **dict.fromkeys(TEAM_COUNTS.values(), DOUBLE),
        **dict.fromkeys(TEAM_PERCENTAGES.values(), DOUBLE),
        fetched_at=TIMESTAMP_NTZ,
    ),
    "box_score_responses": schema(
        response_id=LONG,
        game_id=TEXT,
        http_status=INT,
        payload=TEXT,
        fetched_at=TIMESTAMP_NTZ,
    ),
}

SCHEMAS = {**STORED_TABLES, **FEEDS}
