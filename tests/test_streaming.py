"""Tests that streams are independent of batch boundaries and recover from crashes without data loss or duplicates."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from courtline import jobs
from courtline.sources.schemas import LONG, schema
from courtline.sources.store import open_store
from courtline.sources.tables import read_table, read_tables, create_small_dataframe
from courtline.sources.versions import VersionedFolder
from courtline.streaming.loading import GamePairer, PlayerLineLoader
from courtline.streaming.monitors import BoxScoreDelayMonitor, FeedMonitor
from courtline.streaming.players import CorrectedAveragesTracker, FormTracker
from courtline.streaming.sinks import UpsertTable
from tests import brute_force
from tests.leagues import FETCHED_AT, CareerBuilder, FeedBuilder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_in_parallel,
    count_scanned_rows,
    override_settings,
)


def _make_crashing_stream(stream_class):
    """Return a stream subclass that fails once after writing its second batch, before the checkpoint commit."""

    class CrashingStream(stream_class):
        crashed = False

        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1 and not self.crashed:
                self.crashed = True
                raise InterruptedError("crash made up for the test")

        def catch_up(self):
            try:
                super().catch_up()
            except StreamingQueryException as error:
                assert "made up for the test" in str(error)
                super().catch_up()

    return CrashingStream


REPLAY_CASES = {
    "stream_load_player_lines": (PlayerLineLoader, ["player_line_feed"], "src_seq"),
    "stream_pair_games": (GamePairer, ["game_feed"], "src_seq"),
    "stream_player_form": (FormTracker, ["player_game_stats"], "stat_id"),
    "stream_corrected_averages": (
        CorrectedAveragesTracker,
        ["player_line_feed"],
        "hash(src_seq)",
    ),
    "stream_feed_monitor": (FeedMonitor, ["player_line_feed"], "fetched_at"),
    "stream_box_score_delay": (
        BoxScoreDelayMonitor,
        ["game_feed", "team_line_feed"],
        "fetched_at",
    ),
}


@pytest.fixture(scope="module")
def crashed_streams(spark, messy_dir):
    def replay(name: str):
        stream_class, feeds, order_expr = REPLAY_CASES[name]
        stream_kwargs = (
            {"data_dir": messy_dir} if stream_class in (GamePairer, FormTracker) else {}
        )
        stream = _make_crashing_stream(stream_class)(spark, **stream_kwargs)
        stream.replay(
            {feed: read_table(spark, messy_dir, feed) for feed in feeds},
            expr(order_expr),
            batches=4,
        )
        return stream

    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        return run_in_parallel(replay, REPLAY_CASES)


@pytest.mark.parametrize("name", REPLAY_CASES)
def test_batch_retry_is_idempotent(crashed_streams, messy_dir, name):
    stream = crashed_streams[name].result()
    assert stream.crashed
    assert_matches_sql(stream.result(), messy_dir, name)


@pytest.mark.parametrize(
    "stream_class, columns, expected",
    [
        (PlayerLineLoader, ["src_seq", "points"], (2, 10)),
        (
            CorrectedAveragesTracker,
            ["games_played", "refetched_games", "avg_points"],
            (1, 1, 12.0),
        ),
        (FeedMonitor, ["delivered", "distinct_lines", "bad_minutes"], (6, 3, 1)),
    ],
)
def test_redelivered_lines_are_deduplicated_across_batches(
    spark, tmp_path, stream_class, columns, expected
):
    feeds = FeedBuilder()
    for overrides in ({"mins": "bad"}, {}, {"pts": 12.0}):
        feeds.line("001", 10, **overrides)
    lines_df = read_table(spark, feeds.write(tmp_path), "player_line_feed")
    stream = stream_class(spark)
    for _ in range(2):
        stream.land("player_line_feed", lines_df)
        stream.catch_up()
    assert_same_rows(stream.result().select(columns), [expected])
    if stream_class is PlayerLineLoader:
        assert_same_rows(
            stream.quarantine.read().select("src_seq", "reason"), [(1, "bad_minutes")]
        )


def test_running_stream_reads_games_stored_after_startup(spark, tmp_path):
    data_dir = CareerBuilder().add("A", [10, 20]).write(tmp_path)
    games_df, stats_df = read_tables(spark, data_dir, "games", "player_game_stats")
    store = open_store(spark, data_dir, None, "players")
    store.create_missing_tables(["games"])
    tracker = FormTracker(spark, data_dir=store.root)
    tracker.land("player_game_stats", stats_df.limit(0))
    query = tracker.start(every="1 second")
    try:
        query.processAllAvailable()
        store.append("games", games_df)
        tracker.land("player_game_stats", stats_df)
        # Wait twice: the first call can return after a poll that started before the files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(tracker.result().select("games_played", "season_avg"), [(2, 15.0)])


def test_line_arriving_twenty_days_late_is_counted_once(spark, tmp_path):
    feeds = FeedBuilder()
    feeds.line("001", 10)
    feeds.line(
        "002", 10, mins="bad", fetched_at=FETCHED_AT - datetime.timedelta(days=20)
    )
    lines_df = read_table(spark, feeds.write(tmp_path / "in"), "player_line_feed")
    for src_seq in (1, 2, 2):
        monitor = FeedMonitor(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
        monitor.land("player_line_feed", lines_df.filter(col("src_seq") == src_seq))
        monitor.catch_up()
    assert_same_rows(
        monitor.result().select("delivered", "distinct_lines", "bad_minutes"),
        [(1, 1, 0), (2, 1, 1)],
    )


def test_loads_nine_day_old_files_and_splits_backlog_into_batches(spark, tmp_path):
    feeds = FeedBuilder()
    for player_id in (1, 2, 3):
        feeds.line("001", player_id)
    lines_df = read_table(spark, feeds.write(tmp_path / "in"), "player_line_feed")
    loader = PlayerLineLoader(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    loader.max_batch_bytes = 1
    loader.land("player_line_feed", lines_df.filter("player_id = 1"))
    loader.catch_up()
    processed_files = set((tmp_path / "landing").rglob("part-*"))
    for player_id in (2, 3):
        loader.land("player_line_feed", lines_df.filter(col("player_id") == player_id))
    for backlog_file in set((tmp_path / "landing").rglob("part-*")) - processed_files:
        os.utime(backlog_file, (time.time() - 9 * 86_400,) * 2)
    loader.catch_up()
    loader.catch_up()
    assert_same_rows(loader.result().select("player_id"), [(1,), (2,), (3,)])
    assert (tmp_path / "out" / "progress" / loader.name / "commits" / "2").exists()


def test_stats_arriving_before_game_or_player_are_buffered_and_counted_once(
    spark, tmp_path
):
    data_dir = CareerBuilder().add("A", [10, 20]).add("B", [7]).write(tmp_path / "in")
    players_df, games_df, stats_df = read_tables(
        spark, data_dir, "players", "games", "player_game_stats"
    )
    store = open_store(spark, data_dir, str(tmp_path / "store"))

    def create_tracker() -> FormTracker:
        return _make_crashing_stream(FormTracker)(
            spark, str(tmp_path / "landing"), str(tmp_path / "out"), data_dir=store.root
        )

    store.append("players", players_df.filter("player_id = 1"))
    create_tracker().land("player_game_stats", stats_df)
    arrivals = [
        ("games", games_df.filter("game_id <> '000002'"), [(1, 1, 10.0)]),
        ("games", games_df.filter("game_id = '000002'"), [(1, 2, 15.0)]),
        ("players", players_df.filter("player_id = 2"), [(1, 2, 15.0), (2, 1, 7.0)]),
    ]
    for table_name, df, expected in arrivals:
        store.append(table_name, df)
        create_tracker().catch_up()
        assert_same_rows(
            create_tracker().result().select("player_id", "games_played", "season_avg"),
            expected,
        )
    assert create_tracker().held.read().isEmpty()


def test_key_lookup_scans_small_fraction_of_state_table(spark, tmp_path):
    table = UpsertTable(
        VersionedFolder(spark, str(tmp_path / "state")),
        schema(key=LONG, value=LONG),
        ["key"],
    )
    table.upsert(
        spark.range(0, 1_000_003, 1, 2).selectExpr(
            "id * 7919 % 1000003 AS key", "id AS value"
        ),
        0,
    )
    matched_df = table.read(
        keys=create_small_dataframe(spark, [(0,), (999_999,)], schema(key=LONG))
    )
    assert matched_df.count() == 2
    assert count_scanned_rows(matched_df, "state") < 100_000


def test_streaming_daily_metrics_match_batch_scoring(spark, sample_dir):
    scored_pdf = brute_force.scored_test_rows(sample_dir).eval(
        "squared = (probability - target_over) ** 2"
    )
    expected = scored_pdf.groupby("game_date").agg(
        rows=("stat_id", "size"),
        overs=("target_over", "sum"),
        chance=("probability", "mean"),
        brier=("squared", "mean"),
    )
    assert_same_rows(
        jobs.stream_score_over_under(spark, sample_dir), expected.reset_index()
    )


def test_compaction_preserves_current_and_pre_batch_state(spark, tmp_path):
    table_schema = schema(key=LONG, value=LONG)
    table = UpsertTable(
        VersionedFolder(spark, str(tmp_path)), table_schema, ["key"], compact_every=2
    )
    for batch_id, keys in [(0, [1, 2]), (1, [2, 3]), (2, [3]), (2, [3])]:
        table.upsert(
            create_small_dataframe(
                spark, [(key, batch_id) for key in keys], table_schema
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, 0), (2, 1), (3, 2)])
    assert_same_rows(table.read(before=2), [(1, 0), (2, 1), (3, 1)])
    assert table.folder.read(table_schema).count() == 4
