"""Tests for the CLI and the saved SQL runner."""

from __future__ import annotations

import datetime

import pytest
from courtline.plans.saved_sql import SAVED_QUERIES_DIR, run_sql_file
from courtline.sources.tables import read_table
from tests.leagues import CareerBuilder
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["hot_cold_players", "home_away_splits", "rest_days_effect"]
)
def test_saved_reports_match_reference_sql(spark, messy_dir, name):
    assert_matches_sql(
        run_sql_file(spark, messy_dir, SAVED_QUERIES_DIR / f"{name}.sql"),
        messy_dir,
        name,
    )


def test_sql_file_cannot_overwrite_table(spark, tmp_path):
    data_dir = CareerBuilder().add("A", [1]).write(tmp_path)
    sql_path = tmp_path / "wipe.sql"
    sql_path.write_text(
        "INSERT OVERWRITE players VALUES (5, 'B', 1, NULL, NULL, NULL, NULL)"
    )
    with pytest.raises(ValueError, match="single query"):
        run_sql_file(spark, data_dir, sql_path)
    assert [
        row.player_name for row in read_table(spark, data_dir, "players").collect()
    ] == ["A"]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1 AS player_id",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM one",
        "FROM players INSERT INTO players SELECT *",
        "WITH old AS (SELECT * FROM players) FROM old INSERT INTO players SELECT *",
        "/* SELECT */ CREATE TABLE copy USING parquet LOCATION '{folder}' AS SELECT 1 AS one",
        "EXECUTE IMMEDIATE 'INSERT INTO players SELECT * FROM players'",
        "BEGIN INSERT INTO players SELECT * FROM players; END",
        "DROP VIEW players",
        "SET spark.sql.ansi.enabled = false",
        "SELECT * FROM (SELECT TRANSFORM (player_id) USING 'cat' FROM players)",
        "SELECT (SELECT java_method('java.lang.System', 'gc'))",
    ],
)
def test_unsafe_sql_is_rejected_without_modifying_data(spark, tmp_path, statement):
    data_dir = CareerBuilder().add("A", [1]).write(tmp_path / "in")
    sql_path = tmp_path / "harmful.sql"
    sql_path.write_text(statement.format(folder=data_dir))
    snapshot = {path: path.read_bytes() for path in (tmp_path / "in").iterdir()}
    with pytest.raises(ValueError, match="single query"):
        run_sql_file(spark, data_dir, sql_path)
    assert {path: path.read_bytes() for path in (tmp_path / "in").iterdir()} == snapshot


def test_saved_hot_cold_report_lookback_spans_slices_of_same_date(spark, tmp_path):
    careers = CareerBuilder().add(
        "Shared", [i * i % 37 or None for i in range(40)], days=[0] * 12 + [1] * 28
    )
    for i, rows in enumerate(
        zip(careers.tables["games"], careers.tables["player_game_stats"])
    ):
        for row in rows:
            row["game_id"] = str(i**2 * 13)
    data_dir = careers.write(tmp_path)
    assert_matches_sql(
        run_sql_file(spark, data_dir, SAVED_QUERIES_DIR / "hot_cold_players.sql"),
        data_dir,
        "hot_cold_players",
    )
