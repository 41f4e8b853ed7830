"""Tests for readers and writers. All payloads and malformed text are synthetic."""

from __future__ import annotations

import json
import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtline import jobs
from courtline.sources import files, scratch
from courtline.sources.game_list import land_game_list, read_game_list
from courtline.sources.schemas import INT, LOADED_TABLES, STORED_TABLES, TEXT, schema
from courtline.sources.scratch import materialize, get_checkpoint_dir, staged
from courtline.sources.season_folders import SeasonPartitions
from courtline.sources.store import TableStore
from courtline.sources.tables import read_table, create_small_dataframe
from courtline.sources.versions import JobOutputs, VersionedFolder
from tests.leagues import FETCHED_AT, write_league
from tests.support import assert_same_rows, snapshot_data_files, get_physical_plan

HEADERS = "TEAM_ID PLAYER_ID PLAYER_NAME MIN PTS REB AST STL BLK TO PLUS_MINUS FG_PCT FG3_PCT".split()


def test_create_schema_populates_tables_and_skips_existing_ones(
    spark, messy_dir, sample_dir, tmp_path
):
    expected = []
    for name, table_schema in STORED_TABLES.items():
        source_table = (
            pq.read_table(f"{messy_dir}/{name}.parquet")
            if name in LOADED_TABLES
            else None
        )
        for position, field in enumerate(table_schema, start=1):
            counts = (
                (source_table.num_rows, source_table[field.name].null_count)
                if source_table
                else (0, 0)
            )
            expected.append(
                (name, field.name, position, field.dataType.simpleString(), *counts)
            )
    assert_same_rows(
        jobs.create_schema(spark, messy_dir, store_dir=str(tmp_path)), expected
    )

    files_before = snapshot_data_files(tmp_path)
    assert TableStore(spark, str(tmp_path)).create_missing_tables() == []
    jobs.create_schema(spark, sample_dir, store_dir=str(tmp_path))
    assert snapshot_data_files(tmp_path) == files_before


def test_declared_schemas_match_sample_files(spark, sample_dir):
    for name in LOADED_TABLES:
        assert (
            spark.read.parquet(f"{sample_dir}/{name}.parquet").schema
            == STORED_TABLES[name]
        )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    id_schema = folder.replace(spark.range(3)).schema
    with pytest.raises(InterruptedError), folder.next_version() as path:
        spark.range(50).write.parquet(path)
        raise InterruptedError
    assert folder.read(id_schema).count() == 3
    folder.replace(folder.read(id_schema).filter("id > 0"))
    assert folder.read(id_schema).count() == 2


def test_reads_before_and_after_append_see_separate_snapshots(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    before_df = folder.read(folder.replace(spark.range(3)).schema)
    folder.append(spark.range(4))
    assert_same_rows(
        before_df.groupBy()
        .count()
        .union(folder.read(before_df.schema).groupBy().count()),
        [(3,), (7,)],
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3), spark) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_release_scratch_deletes_only_current_run_dir(spark, monkeypatch):
    other_run_df = materialize(spark.range(3))
    monkeypatch.setattr(scratch, "_RUN_FOLDER_NAME", "this-run")
    monkeypatch.setattr(scratch, "_own_run_folders", set())
    materialize(spark.range(3))
    run_dir = Path(get_checkpoint_dir(spark)) / "this-run"
    assert run_dir.exists()
    scratch.release_scratch(spark)
    assert not run_dir.exists() and other_run_df.count() == 3


def test_uncommitted_write_exposes_no_season_partitions(spark, tmp_path, monkeypatch):
    table = SeasonPartitions(spark, str(tmp_path), schema(season=TEXT, points=INT))

    def publish(*rows: tuple) -> None:
        table.replace_seasons(create_small_dataframe(spark, rows, table.schema))

    publish(("a", 1), (None, 1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "create_marker", lambda spark, path: None)
        publish(("a", 2), (None, 2), ("", 2))
    publish(("a", 3))
    assert_same_rows(table.read(), [("a", 3), (None, 1)])


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


tricky_text = st.text(
    st.sampled_from(list(',"\\\r\n\t \0#﻿a')) | st.characters(codec="utf-8"), max_size=6
)


def test_landed_game_list_round_trips_with_partition_pruning(
    spark, messy_dir, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    feed_df = read_table(spark, messy_dir, "game_feed")
    land_game_list(feed_df, folder)
    for season, league_id in (("2023-24", "00"), ("2023-24", "0"), ("", "00")):
        landed_df = read_game_list(folder, season, league_id)
        expected_df = feed_df.filter(
            (feed_df.season == season) & (feed_df.league_id == league_id)
        )
        assert (
            landed_df.count() == expected_df.count() > 0
            and landed_df.exceptAll(expected_df).isEmpty()
        )
        assert "PartitionFilters: [isnotnull(season_folder" in get_physical_plan(
            landed_df
        )


def _build_responses(status_payload_pairs: list[tuple]) -> list[dict]:
    return [
        {
            "response_id": response_id,
            "game_id": "007",
            "http_status": status,
            "payload": payload,
            "fetched_at": FETCHED_AT,
        }
        for response_id, (status, payload) in enumerate(status_payload_pairs)
    ]


def _parse_responses(responses: list[dict]) -> list[tuple]:
    def cast_value(header, value):
        if value is None or header in ("PLAYER_NAME", "MIN"):
            return value
        try:
            number = float(value)
        except ValueError:
            return None
        return (
            None
            if math.isnan(number)
            else number if header.endswith("PCT") else int(number)
        )

    lines = []
    for response in responses:
        try:
            players, teams, *_ = json.loads(response["payload"])["resultSets"]
        except (ValueError, TypeError, KeyError):
            continue
        for kind, result_set in (
            (("player", players), ("team", teams))
            if response["http_status"] == 200
            else ()
        ):
            for row_number, row in enumerate(result_set.get("rowSet", []), start=1):
                record = dict(zip(result_set.get("headers", []), row or []))
                values = [cast_value(header, record.get(header)) for header in HEADERS]
                lines.append(
                    (
                        response["response_id"],
                        kind,
                        row_number,
                        response["game_id"],
                        *values,
                    )
                )
    return lines


def test_scan_box_scores_matches_reference_parser_on_realistic_responses(
    spark, larger_dir
):
    responses = pq.read_table(f"{larger_dir}/box_score_responses.parquet").to_pylist()
    assert_same_rows(
        jobs.scan_box_scores(spark, larger_dir), _parse_responses(responses)
    )


def test_edge_case_responses_are_parsed_or_quarantined(spark, tmp_path):
    rows = [
        [5.0, 'Vić "\\\n', "16:19", 7e9],
        ["7", "5", None, "x"],
        ["n/a"],
        [],
        None,
        [math.nan, "", "", 1, "extra"],
    ]
    players = {
        "name": "x" * 40_000,
        "rowSet": rows,
        "headers": ["PTS", "PLAYER_NAME", "MIN", "TEAM_ID"],
    }
    teams = {
        "headers": ["FG_PCT", "pts", "TO"],
        "rowSet": [[0.455, 3, 1e1], ["NaN", 3, "5d"]],
    }
    valid_json = json.dumps({"resultSets": [players, teams]})
    valid_payloads = [
        valid_json,
        f"\n {json.dumps({'x': {'resultSets': 1}, 'resultSets': [players, teams, 7]}, indent=1)} \n",
        json.dumps({"resultSets": [{"rowSet": [[1]]}, {}]}),
    ]
    malformed = [
        valid_json[:-1],
        valid_json[:-2],
        valid_json + "x",
        valid_json + "}",
        valid_json + valid_json,
        valid_json + ',"more":1',
        "",
        "<html>",
    ]
    malformed.append(json.dumps({"resultSets": [teams, teams]}).replace('"', "'"))
    wrong_schema = [
        f"[{valid_json}]",
        "null",
        "{}",
        '{"resultSets": 2}',
        json.dumps({"resultSets": [players]}),
    ]
    cases = [
        (200, payload) for payload in (*valid_payloads, *malformed, *wrong_schema, None)
    ] + [(503, valid_json), (None, valid_json)]
    responses = _build_responses(cases)
    data_dir = write_league(tmp_path / "in", box_score_responses=responses)
    outputs = JobOutputs(spark, str(tmp_path))
    assert_same_rows(
        jobs.scan_box_scores(spark, data_dir, out_dir=outputs.root),
        _parse_responses(responses),
    )

    quarantined_df = spark.read.parquet(
        outputs["quarantine/responses"].current()
    ).orderBy("response_id")
    expected_reasons = (
        ["broken_json"] * len(malformed)
        + ["result_sets"] * len(wrong_schema)
        + ["no_payload", *["http_status"] * 2]
    )
    assert [row.reason for row in quarantined_df.collect()] == expected_reasons


def test_truncated_or_corrupted_payloads_yield_no_partial_records(spark, tmp_path):
    result_set = {"headers": ["PTS", "MIN"], "rowSet": [[12, "1:05"], [None, "7"]]}
    valid_json = json.dumps(
        {
            "note": {"a": [1]},
            "resultSets": [result_set, result_set, result_set],
            "more": ["x"],
        }
    )
    corrupted = [
        text
        for i in range(len(valid_json))
        for text in (valid_json[:i], valid_json[:i] + valid_json[i + 1 :])
    ]
    responses = _build_responses([(200, payload) for payload in corrupted])
    data_dir = write_league(tmp_path, box_score_responses=responses)
    assert_same_rows(jobs.scan_box_scores(spark, data_dir), _parse_responses(responses))
