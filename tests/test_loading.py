"""Check the table store's contents after load and repair jobs, including interrupted and repeated runs."""

from __future__ import annotations

import json
import math
import shutil

import pytest
from pyspark.sql.functions import col

from courtline import jobs
from courtline.ingest.publishing import get_published_appearances
from courtline.quality.constraints import count_constraint_violations
from courtline.sources.schemas import LOADED_TABLES
from courtline.sources.store import TableStore, open_store
from courtline.sources.tables import read_appearances, read_table
from tests.leagues import CareerBuilder, FeedBuilder, write_league
from tests.support import as_tuples, assert_same_rows, snapshot_data_files


def _open_store_copy(spark, data_dir: str) -> TableStore:
    return open_store(spark, data_dir, None, *LOADED_TABLES)


def _read_quarantine(store: TableStore, *scope: str):
    return store.spark.read.parquet(store.quarantine(*scope).current())


def test_recovers_missing_box_scores_from_first_complete_response(spark, tmp_path):
    feeds = FeedBuilder()

    def add_response(game_id: str, player_rows: list[list], status: int = 200) -> None:
        players = {
            "headers": ["TEAM_ID", "PLAYER_ID", "PLAYER_NAME", "MIN", "PTS"],
            "rowSet": player_rows,
        }
        payload = json.dumps(
            {"resultSets": [players, {"headers": ["TEAM_ID"], "rowSet": [[1], [2]]}]}
        )
        row = feeds.row(
            "box_score_responses", game_id=game_id, http_status=status, payload=payload
        )
        row["response_id"] = row["src_seq"]

    for game_id in ("has lines", "recoverable", "spoiled", "unanswered"):
        feeds.game(game_id, box_score=game_id == "has lines")
    add_response("has lines", [[1, 7, "Seven", "10:00", 1]])
    add_response("recoverable", [[1, 7, "Seven", "10:00", 2]], status=503)
    add_response("recoverable", [])
    add_response(
        "recoverable",
        [
            [1, 7, "Seven", "10:00", 3],
            [2, 8, "Eight", "", None],
            [2, 9, "Nine", None, None],
        ],
    )
    add_response("recoverable", [[1, 6, "Six", "10:00", 4]])
    add_response("spoiled", [[1, 5, "Five", "soon", 5]])

    data_dir = feeds.write(tmp_path)
    store = _open_store_copy(spark, data_dir)
    expected = [
        ("recoverable", "loaded", None),
        ("spoiled", "failed", "line"),
        ("unanswered", "failed", "box_score"),
    ]
    assert_same_rows(
        jobs.recover_box_scores(spark, data_dir, store_dir=store.root), expected
    )
    appearances_df = read_appearances(spark, store.root).select(
        "game_id", "player_name", "points"
    )
    assert_same_rows(
        appearances_df, [("recoverable", "Seven", 3), ("recoverable", "Eight", 0)]
    )
    assert store.read("team_game_stats").count() == 2


def _assert_same_tables(store: TableStore, other_store: TableStore) -> None:
    for name in LOADED_TABLES:
        assert_same_rows(
            store.read(name).drop("stat_id"), other_store.read(name).drop("stat_id")
        )
    violations_df = jobs.check_constraints(store.spark, store.root)
    assert violations_df.filter(
        "rule_kind = 'primary_key' AND violations > 0"
    ).isEmpty()


@pytest.mark.parametrize(
    "name, table, changed",
    [
        ("remove_reloaded_stats", "player_game_stats", "copies > 1"),
        ("apply_stat_corrections", "player_game_stats", "true"),
    ],
)
def test_repair_job_persists_changes_and_is_idempotent(
    spark, messy_dir, name, table, changed
):
    store = _open_store_copy(spark, messy_dir)
    job = getattr(jobs, name)
    changes_df = job(spark, messy_dir, store_dir=store.root).filter(changed)
    common_columns = [
        column for column in store.read(table).columns if column in changes_df.columns
    ]
    assert not changes_df.isEmpty()
    assert set(as_tuples(changes_df.select(common_columns))) <= set(
        as_tuples(store.read(table).select(common_columns))
    )

    rows_after_first_run = as_tuples(store.read(table))
    assert job(spark, messy_dir, store_dir=store.root).filter(changed).collect() == []
    assert_same_rows(store.read(table), rows_after_first_run)


def test_deduplicating_reloaded_stats_keeps_first_row(spark, league_dir):
    rows_by_key = {}
    for row in sorted(as_tuples(read_table(spark, league_dir, "player_game_stats"))):
        rows_by_key.setdefault(row[:3] if None in row[1:3] else row[1:3], []).append(
            row
        )
    expected = [
        (*rows[0], len(rows), len({row[3:] for row in rows}) > 1)
        for rows in rows_by_key.values()
    ]
    assert_same_rows(jobs.remove_reloaded_stats(spark, league_dir), expected)


def test_corrections_update_only_points_rebounds_and_assists(spark, league_dir):
    lines_by_key = {}
    for line in sorted(
        read_table(spark, league_dir, "player_line_feed").collect(),
        key=lambda line: line.src_seq,
    ):
        if None not in (line.mins, line.player_id, line.team_id):
            lines_by_key.setdefault((line.game_id, line.player_id), []).append(line)
    expected_rows, expected_changes = [], []
    for row in as_tuples(read_table(spark, league_dir, "player_game_stats")):
        lines, stats = lines_by_key.get(row[1:3], []), row[4:7]
        if len({line.team_id for line in lines}) == 1:
            latest_stats = (lines[-1].pts, lines[-1].reb, lines[-1].ast)
            stats = tuple(
                old if new is None or math.isnan(new) else int(new)
                for old, new in zip(stats, latest_stats)
            )
        expected_rows.append((*row[:4], *stats, *row[7:]))
        expected_changes += [(*row[:3], *row[4:7], *stats)] * (stats != row[4:7])

    store = _open_store_copy(spark, league_dir)
    assert expected_changes
    assert_same_rows(
        jobs.apply_stat_corrections(spark, league_dir, store_dir=store.root),
        expected_changes,
    )
    assert_same_rows(store.read("player_game_stats"), expected_rows)


def test_republishing_season_overwrites_only_its_partition(spark, tmp_path):
    out_dir = tmp_path / "out"
    initial_dir = (
        CareerBuilder()
        .add("A", [1, 2, 3], days=[0, 400, 401])
        .write(tmp_path / "first")
    )
    updated_dir = (
        CareerBuilder().add("A", [7, 8], days=[0, 400]).write(tmp_path / "second")
    )
    jobs.publish_season_folders(spark, initial_dir, out_dir=str(out_dir))
    old_season_files = snapshot_data_files(
        out_dir / "appearances" / "season_folder=2023-24"
    )
    jobs.publish_season_folders(
        spark, updated_dir, season="2024-25", out_dir=str(out_dir)
    )
    assert (
        old_season_files
        and snapshot_data_files(out_dir / "appearances" / "season_folder=2023-24")
        == old_season_files
    )
    published_df = get_published_appearances(spark, str(out_dir)).read()
    assert_same_rows(
        published_df.select("season", "points"), [("2023-24", 1), ("2024-25", 8)]
    )


def test_counts_key_and_not_null_violations(spark, tmp_path):
    teams = [
        {"team_id": team_id, "team_name": name}
        for team_id, name in ((1, ""), (1, "A"), (None, None), (2, "B"))
    ]
    player_teams = enumerate([1, 3, 3, None])
    players = [
        {"player_id": player_id, "player_name": "P", "team_id": team_id}
        for player_id, team_id in player_teams
    ]
    data_dir = write_league(tmp_path, teams=teams, players=players)
    violations_df = count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in ("teams", "players")}
    )
    expected = [
        ("teams", "team_id", "primary_key", 3, 4),
        ("teams", "team_name", "not_null", 1, 4),
        ("players", "team_id", "foreign_key", 2, 4),
    ]
    assert_same_rows(violations_df.filter(col("violations") > 0), expected)
