"""Small league datasets for tests. All teams, players, games and invalid values are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Sequence
from decimal import Decimal
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtline.sources.schemas import (
    FEEDS,
    LOADED_TABLES,
    PLAYER_COUNTS,
    SCHEMAS,
    TEAM_COUNTS,
    TEAM_PERCENTAGES,
)

OPENING_DAY = datetime.date(2023, 10, 1)
FETCHED_AT = datetime.datetime(2024, 3, 9, 12)
SKEWED_PLAYER_ID = 9

EDGE_CASE_NAMES = [
    "",
    " ",
    "Ana Vić",
    "ANA VIĆ",
    "Ana Vić",
    " Ana  Vić ",
    "Ana Vić",
    "Bo, Jr.",
    'Cy "Ace" Doe',
    '"',
    "D\\'Arc\\",
    "Line\nBreak",
    "Carriage\r\nReturn\r",
    "#1",
    "null",
    "tavrin low",
    "ｼｷ",
    "\U00020000",
]


def write_league(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table and feed as Parquet. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in (*LOADED_TABLES, *FEEDS):
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def day(offset: int) -> datetime.date:
    return OPENING_DAY + datetime.timedelta(days=offset)


class CareerBuilder:
    """Builds players on team 1 from lists of points, creating a separate game for each appearance."""

    def __init__(self) -> None:
        self.tables = {"players": [], "games": [], "player_game_stats": []}

    def add(
        self,
        name: str,
        points: Sequence,
        days: Sequence[int] = (),
        teams: Sequence[tuple] = (),
    ) -> CareerBuilder:
        """Add a player and their games, which default to home games against team 2 on consecutive days."""
        player_id = len(self.tables["players"]) + 1
        self.tables["players"].append(
            {"player_id": player_id, "player_name": name, "team_id": 1}
        )
        for i, game_points in enumerate(points):
            game_number = len(self.tables["games"]) + 1
            home, away = teams[i] if teams else (1, 2)
            game = {
                "game_id": f"{game_number:06d}",
                "game_date": day(days[i] if days else i),
            }
            season = "2023-24" if game["game_date"] < day(300) else "2024-25"
            self.tables["games"].append(
                {**game, "season": season, "home_team_id": home, "away_team_id": away}
            )
            self.tables["player_game_stats"].append(
                {
                    "stat_id": game_number,
                    "game_id": game["game_id"],
                    "player_id": player_id,
                    "points": game_points,
                }
            )
        return self

    def write(self, folder: Path) -> str:
        return write_league(folder, **self.tables)


class FeedBuilder:
    """Builds feeds for stored teams 1 and 2, assigning ``src_seq`` in insertion order."""

    def __init__(self) -> None:
        self.tables = {name: [] for name in FEEDS}
        self.tables["teams"] = [
            {"team_id": 1, "team_name": "One"},
            {"team_id": 2, "team_name": "Two"},
        ]

    def row(self, feed: str, **values) -> dict:
        defaults = {"season": "2023-24", "league_id": "00", "fetched_at": FETCHED_AT}
        self.tables[feed].append(
            {"src_seq": len(self.tables[feed]) + 1, **defaults, **values}
        )
        return self.tables[feed][-1]

    def line(self, game_id: str, player_id: int | None, **values) -> dict:
        defaults = {
            "team_id": 1,
            "player_name": f"Player {player_id}",
            "mins": "16:19",
            "pts": 10.0,
        }
        return self.row(
            "player_line_feed",
            game_id=game_id,
            player_id=player_id,
            **{**defaults, **values},
        )

    def game(
        self,
        game_id: str,
        home: dict | None = None,
        away: dict | None = None,
        box_score: bool = True,
    ) -> None:
        """Add a valid game, applying any ``home`` and ``away`` overrides to its two game feed rows."""
        for team_id, matchup, overrides in (
            (1, "ONE vs. TWO", home),
            (2, "TWO @ ONE", away),
        ):
            defaults = {
                "game_date": "2024-01-05",
                "matchup": matchup,
                "team_id": team_id,
                "pts": 100.0 + team_id,
            }
            self.row("game_feed", game_id=game_id, **{**defaults, **(overrides or {})})
            if box_score:
                self.line(game_id, 10 * team_id, team_id=team_id)
                self.row(
                    "team_line_feed",
                    game_id=game_id,
                    team_id=team_id,
                    pts=100.0 + team_id,
                )

    def write(self, folder: Path) -> str:
        return write_league(folder, **self.tables)


class _RandomDataGenerator(random.Random):
    def spoil(self, value, *bad_values, chance: float = 0.05):
        """Replace a value with null or one of ``bad_values``, with probability ``chance``."""
        return self.choice([None, *bad_values]) if self.random() < chance else value

    def moment(self) -> datetime.datetime:
        """Return a random timestamp near a daylight saving time transition."""
        return FETCHED_AT + datetime.timedelta(
            hours=self.randrange(40), microseconds=self.choice([0, 0, 1, -1])
        )


_TEAM_IDS = [-3, 1, 2, 3, 2**53 + 1, 2**53 + 2]


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    names = [
        *EDGE_CASE_NAMES,
        "Same Name",
        "Same Name",
        "Tavrin Okolesh",
        "Tavrin Okolesh",
    ]
    players = [
        {
            "player_id": 2**53 + i if i % 2 else 100 + i,
            "player_name": name,
            "team_id": rng.spoil(_TEAM_IDS[i % len(_TEAM_IDS)], 77),
            "player_position": rng.choice(["G", "F", "", None]),
        }
        for i, name in enumerate(names)
    ]
    games, player_stats, team_stats = [], [], []
    for i in range(260):
        home, away = (rng.spoil(team, 77, 1) for team in rng.sample(_TEAM_IDS, 2))
        date = day(rng.choice([-250, -120, 0]) + rng.randrange(36))
        game = {
            "game_id": f"{rng.randrange(100):03d}{i}",
            "game_date": date,
            "season": rng.spoil(
                "2022-23" if date < OPENING_DAY else "2023-24", "", "2023/24 é"
            ),
            "home_team_id": home,
            "away_team_id": away,
            "home_score": rng.spoil(rng.randrange(95, 102)),
            "away_score": rng.spoil(rng.randrange(95, 102)),
        }
        games += [game] * (rng.random() > 0.03)
        lineup = [
            row["player_id"]
            for row in players
            if row["team_id"] in (home, away) or rng.random() < 0.03
        ]
        for player_id in [
            *lineup,
            *lineup[: rng.randrange(2)],
            *[SKEWED_PLAYER_ID] * (400 if i == 5 else 3),
        ]:
            player_stats.append(
                {
                    "game_id": rng.spoil(game["game_id"], "", chance=0.02),
                    "player_id": rng.spoil(player_id, 5, chance=0.02),
                    "minutes_played": rng.spoil(
                        Decimal(rng.randrange(1, 4000)) / 100, Decimal(0), Decimal(-1)
                    ),
                    **{stat: rng.spoil(rng.randrange(4), -2) for stat in PLAYER_COUNTS},
                    "points": rng.spoil(
                        rng.choice([0, 5, 10, 10, 30]), -2, chance=0.15
                    ),
                }
            )
        for team_id in [home, away] * rng.choice([0, 1, 1, 1, 2]):
            counts = {stat: rng.spoil(rng.randrange(95, 102)) for stat in TEAM_COUNTS}
            percentages = {
                stat: rng.spoil(Decimal(rng.randrange(1001)) / 1000)
                for stat in TEAM_PERCENTAGES
            }
            team_stats.append(
                {
                    "game_id": rng.spoil(game["game_id"]),
                    "team_id": team_id,
                    **counts,
                    **percentages,
                }
            )
    for stats in (player_stats, team_stats):
        for row, stat_id in zip(
            stats, rng.sample(range(-50, 10_000), len(stats)), strict=True
        ):
            row["stat_id"] = stat_id
    unassigned_players = [
        {"player_id": SKEWED_PLAYER_ID, "player_name": "Shared"},
        {"player_id": 8, "player_name": "Idle"},
    ]
    return {
        "teams": [
            {"team_id": team_id, "team_name": f"Club {team_id}"}
            for team_id in _TEAM_IDS
        ],
        "players": [*players, *unassigned_players],
        "games": [*games, {"game_id": "999999", "game_date": day(90)}],
        "player_game_stats": player_stats,
        "team_game_stats": team_stats,
    }


def _add_teams_and_rosters(
    rng: _RandomDataGenerator, feeds: FeedBuilder, player_ids: list[int]
) -> None:
    for team_id in [None, 1, 50, 50, 51, 51, 51]:
        feeds.row(
            "team_feed",
            team_id=team_id,
            full_name=rng.spoil(rng.choice(EDGE_CASE_NAMES), chance=0.3),
        )
    bad_dates = (
        "",
        "FEB 30, 1999",
        "1999-2-5",
        "FOO 05, 1999",
        " 1999-02-05",
        "February 05, 1999",
        "0000-01-01",
    )
    for _ in range(120):
        row = feeds.row(
            "roster_feed",
            season=rng.choice(["2022-23", "2023-24", "2023-24"]),
            team_id=rng.choice([*_TEAM_IDS, 50, 77]),
            player_id=rng.spoil(rng.choice(player_ids)),
            player_name=rng.spoil(rng.choice(EDGE_CASE_NAMES)),
            player_position=rng.choice(["G", "", None]),
            height=rng.choice(["6-4", None]),
            weight=rng.spoil(
                "0210", "", "210 lbs", "210\n", "٢١", "9999999999", "-5", chance=0.3
            ),
            birth_date=rng.spoil(
                rng.choice(["2000-02-29", "fEb 05, 1999", "DEC 31, 2001"]),
                *bad_dates,
                chance=0.3,
            ),
        )
        feeds.tables["roster_feed"] += [row] * (rng.random() < 0.1)


def _add_box_score(
    rng: _RandomDataGenerator,
    feeds: FeedBuilder,
    game_id: str,
    teams: list[int],
    player_ids: list[int],
) -> None:
    for team_id in teams:
        for player_id in [SKEWED_PLAYER_ID, *rng.sample(player_ids, 4)]:
            mins = rng.choice(
                ["16:19", "0:00", "5:7", "12", "16.315", "999.9951", "", None]
            )
            row = feeds.line(
                game_id,
                rng.spoil(player_id, chance=0.005),
                team_id=rng.spoil(team_id, 77, chance=0.005),
                player_name=rng.spoil(rng.choice(EDGE_CASE_NAMES), chance=0.005),
                mins=rng.spoil(
                    mins, "1:2:3", "16:", "12\n", " 12", "1e1", "12.", chance=0.01
                ),
                fetched_at=rng.moment(),
                **{
                    source_col: rng.spoil(float(rng.randrange(-1, 30)), nan)
                    for source_col in PLAYER_COUNTS.values()
                },
            )
            feeds.tables["player_line_feed"] += [row] * (rng.random() < 0.1)
        if rng.random() < 0.8:
            row = feeds.row(
                "team_line_feed",
                game_id=game_id,
                team_id=rng.spoil(team_id, 77, chance=0.02),
                fetched_at=rng.moment(),
                **{
                    source_col: rng.spoil(float(rng.randrange(120)), nan)
                    for source_col in TEAM_COUNTS.values()
                },
                **{
                    source_col: rng.choice(
                        [0.0, 0.4565, 0.5005, 0.9995, 1 / 3, nan, None]
                    )
                    for source_col in TEAM_PERCENTAGES.values()
                },
            )
            feeds.tables["team_line_feed"] += [row] * (rng.random() < 0.1)


def generate_messy_league(seed: int) -> dict[str, list[dict]]:
    """Generate a league with many nulls, ties, duplicates and invalid values, and a third of the stats on one id."""
    rng = _RandomDataGenerator(seed)
    feeds = FeedBuilder()
    stored_tables = _generate_stored_tables(rng)
    player_ids = [player["player_id"] for player in stored_tables["players"]] + list(
        range(500, 560)
    )
    _add_teams_and_rosters(rng, feeds, player_ids)
    game_ids = [game["game_id"] for game in stored_tables["games"][:40]] + [
        f"00500{i}" for i in range(90)
    ]
    for game_id in rng.sample(game_ids, len(game_ids)):
        teams = rng.sample([*_TEAM_IDS, 50], 2)
        date = day(rng.randrange(30)).isoformat()
        for team_idx in rng.choice(
            [[0, 1]] * 8 + [[1, 0]] * 8 + [[], [0], [0, 0], [0, 1, 1]]
        ):
            feeds.row(
                "game_feed",
                season=rng.choice(["2023-24"] * 30 + ["2022-23", ""]),
                league_id=rng.choice(["00"] * 30 + ["15", "0"]),
                game_id=rng.spoil(game_id, chance=0.02),
                game_date=rng.spoil(
                    date,
                    "2023-02-29",
                    "2023-1-5",
                    f"{date} ",
                    "TBD",
                    "2023-10-09",
                    chance=0.1,
                ),
                matchup=rng.spoil(
                    ["A vs. B", "B @ A"][team_idx],
                    "A vs",
                    "A VS. B",
                    "A vs B",
                    "A vs. @",
                    chance=0.1,
                ),
                team_id=rng.spoil(teams[team_idx], 77, chance=0.03),
                pts=rng.spoil(float(rng.randrange(90, 110)), nan, chance=0.03),
                fetched_at=rng.moment(),
            )
        game_player_ids = rng.sample(player_ids, 7)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2])):
            _add_box_score(rng, feeds, game_id, teams, game_player_ids)
    return {**feeds.tables, **stored_tables}
