"""Tests that check reports on small leagues against hand-calculated results, independent of the reference SQL."""

from __future__ import annotations

import math
from decimal import Decimal

from courtline import jobs
from tests.leagues import CareerBuilder, FeedBuilder, day, write_league
from tests.support import assert_same_rows

HOME, AWAY, FORMER_TEAM = (1, 2), (2, 1), (2, 3)


def _build_games(*games: tuple) -> list[dict]:
    columns = ("home_team_id", "away_team_id", "home_score", "away_score")
    return [
        {
            "game_id": f"{index:02d}",
            "game_date": day(day_offset),
            "season": "s",
            **dict(zip(columns, values)),
        }
        for index, (day_offset, *values) in enumerate(games)
    ]


def _add_team_game_lines(
    feeds: FeedBuilder,
    day_offset: int,
    team_id: int,
    matchup: str,
    points_by_player: dict[int, float | None],
) -> None:
    feeds.row(
        "game_feed",
        game_id=f"{day_offset:02d}",
        game_date=str(day(day_offset)),
        matchup=matchup,
        team_id=team_id,
    )
    for player_id, points in points_by_player.items():
        feeds.line(f"{day_offset:02d}", player_id, team_id=team_id, pts=points)


def _write_traded_player_feeds(folder) -> str:
    feeds = FeedBuilder()
    feeds.tables["players"] = [
        {"player_id": 7, "player_name": "Ida Roam", "team_id": 1},
        {"player_id": 8, "player_name": "Ida Two"},
    ]
    for game in [
        (0, 1, "A vs. B", 10.0),
        (2, 1, "A @ B", 4.0),
        (3, 2, "B vs. A", 20.0),
        (9, 1, "A @ C", None),
    ]:
        _add_team_game_lines(feeds, *game[:3], {7: game[3]})
    feeds.line("00", 7, pts=99.0)
    return feeds.write(folder)


def test_form_cards(spark, tmp_path):
    careers = (
        CareerBuilder()
        .add("Hot", [0] * 10 + [15] * 10)
        .add("Cold", [31] * 5 + [10] * 10)
    )
    careers.add("Even", [0] * 10 + [4] * 10)
    expected = [
        (
            "Hot",
            20,
            "7.5",
            "15.0",
            "+7.5",
            "Hot is hot: 7.5 points over their average in the last 10 games.",
        ),
        (
            "Cold",
            15,
            "17.0",
            "10.0",
            "-7.0",
            "Cold is cold: 7.0 points under their average in the last 10 games.",
        ),
        ("Even", 20, "2.0", "4.0", "+2.0", "Even is scoring about as usual."),
    ]
    assert_same_rows(jobs.player_form_cards(spark, careers.write(tmp_path)), expected)


def test_scoring_series_and_game_log_keep_display_order_for_duplicate_names(
    spark, tmp_path, monkeypatch
):
    careers = (
        CareerBuilder()
        .add("Twin", [30, 10, 20], days=[4, 0, 2])
        .add("Other", [50])
        .add("Twin", [1, None], days=[1, 3])
    )
    data_dir = careers.write(tmp_path)
    for max_pushed_keys in (1000, 1):
        monkeypatch.setattr("courtline.sources.tables.MAX_PUSHED_KEYS", max_pushed_keys)
        series = jobs.scoring_series(spark, data_dir, name="Twin").collect()
        assert [(row.points, row.rolling_10_avg) for row in series] == [
            (10, 10),
            (1, 1),
            (20, 15),
            (None, 1),
            (30, 20),
        ]
        game_log = jobs.player_game_log(spark, data_dir, name="Twin").collect()
        assert [(row.log_number, row.points) for row in game_log] == [
            (1, 30),
            (2, None),
            (3, 20),
            (4, 1),
            (5, 10),
        ]


def test_latest_date_ignores_dates_with_only_unknown_players(spark, tmp_path):
    careers = CareerBuilder().add("Known", [2, 4]).add("Gone", [9], days=[5])
    careers.tables["players"].pop()
    assert_same_rows(
        jobs.hot_cold_players(spark, careers.write(tmp_path)),
        [(1, "Known", day(1), 4, 3.0, 3.0, 0.0)],
    )


def test_searched_matchup_log(spark, tmp_path):
    matchup_log_df = jobs.searched_matchup_log(
        spark, _write_traded_player_feeds(tmp_path), pattern="^ida", length=2
    )
    assert_same_rows(
        matchup_log_df.select("player_id", "log_number", "matchup", "points"),
        [(7, 1, "A @ C", None), (7, 2, "B vs. A", 20)],
    )


def test_returning_to_former_team_starts_new_stint(spark, tmp_path):
    expected = [
        (7, 1, 1, day(0), day(2), 2, day(3)),
        (7, 2, 2, day(3), day(3), 1, day(9)),
        (7, 3, 1, day(9), day(9), 1, None),
    ]
    assert_same_rows(
        jobs.player_team_stints(spark, _write_traded_player_feeds(tmp_path)), expected
    )


def test_true_home_away_splits_use_team_at_game_time(spark, tmp_path):
    assert_same_rows(
        jobs.true_home_away_splits(spark, _write_traded_player_feeds(tmp_path)),
        [(7, 2, 2, 15.0, 2.0, 1)],
    )


def test_absences_are_counted_only_within_teammate_tenure(spark, tmp_path):
    feeds = FeedBuilder()
    for day_offset, points in enumerate([99, 10, 20, None, 40, 11, 12, 99]):
        _add_team_game_lines(
            feeds,
            day_offset,
            1,
            "A @ B",
            {7: points, **({8: 5} if day_offset in (1, 5, 6) else {})},
        )
    assert_same_rows(
        jobs.teammate_absence_effect(spark, feeds.write(tmp_path)),
        [(1, 7, 8, 3, 3, 11.0, 20.0, 9.0)],
    )


def test_reconcile_scores_reports_each_discrepancy_type(spark, tmp_path):
    def build_stats(*game_points: tuple[str, int]) -> list[dict]:
        return [
            {"stat_id": stat_id, "game_id": game_id, "points": points}
            for stat_id, (game_id, points) in enumerate(game_points)
        ]

    data_dir = write_league(
        tmp_path,
        games=_build_games(*[(0, 1, 2, 3, 2)] * 4, (0, 1, 2, 3, None)),
        team_game_stats=build_stats(
            ("00", 3), ("00", 2), ("01", 5), ("02", 6), ("03", 5), ("04", 5)
        ),
        player_game_stats=build_stats(
            ("00", 5), ("01", 5), ("01", 5), ("02", 4), ("04", None), ("99", 1)
        ),
    )
    expected = [
        ("00", 5, 2, 1, 5, 5, "ok"),
        ("01", 5, 1, 2, 5, 10, "player_mismatch"),
        ("02", 5, 1, 1, 6, 4, "team_mismatch"),
        ("03", 5, 1, 0, 5, None, "no_stats"),
        ("04", None, 1, 1, 5, None, "no_score"),
    ]
    assert_same_rows(jobs.reconcile_scores(spark, data_dir), expected)


def test_rollup_distinguishes_null_position_from_subtotal(spark, tmp_path):
    careers = (
        CareerBuilder()
        .add("A", [10, 20, None], teams=[HOME, AWAY, FORMER_TEAM])
        .add("B", [3])
    )
    careers.tables["players"][0]["player_position"] = "G"
    rollup_df = (
        jobs.scoring_rollup(spark, careers.write(tmp_path))
        .filter("rollup_code > 4")
        .drop("season", "avg_minutes")
    )
    expected = [
        (5, "G", None, 3, 1, 15.0),
        (5, None, None, 1, 1, 3.0),
        (6, None, "home", 2, 2, 6.5),
        (6, None, "away", 1, 1, 20.0),
        (6, None, "neither", 1, 1, None),
        (7, None, None, 4, 2, 11.0),
    ]
    assert_same_rows(rollup_df, expected)


def test_rest_curve(spark, tmp_path):
    careers = (
        CareerBuilder()
        .add("A", [10, 4, None, 16], days=[0, 1, 2, 30])
        .add("B", [1, 5], days=[3, 4])
    )
    expected = [(1, 2, 2, 4.5, -2.0, math.sqrt(32)), (7, 1, 1, 16.0, 6.0, None)]
    assert_same_rows(jobs.rest_curve(spark, careers.write(tmp_path)), expected)


def test_workload_windows_include_start_date_and_exclude_current_date(spark, tmp_path):
    careers = CareerBuilder().add("A", [0] * 5, days=[0, 7, 7, 8, 29])
    minutes_played = [Decimal("10.25"), Decimal(20), None, Decimal(5), Decimal(1)]
    for row, minutes in zip(careers.tables["player_game_stats"], minutes_played):
        row["minutes_played"] = minutes
    actual = [
        tuple(row)[2:]
        for row in jobs.minutes_workload(spark, careers.write(tmp_path))
        .orderBy("game_date")
        .collect()
    ]
    assert actual == [
        (10.25, 0, 0, 0, 0),
        (20, 1, 10.25, 1, 10.25),
        (5, 2, 20, 3, 30.25),
        (1, 0, 0, 3, 25),
    ]


def test_standings_give_tied_teams_the_same_rank(spark, tmp_path):
    games = _build_games(
        (0, 1, 2, 10, 8),
        (1, 3, 2, 7, 1),
        (2, 1, 3, 5, 5),
        (3, 1, 1, 9, 0),
        (4, 1, 2, None, 3),
    )
    data_dir = write_league(
        tmp_path, games=games, teams=[{"team_id": 1, "team_name": "One"}]
    )
    expected = [
        ("s", 1, "One", 1, 0, 1, 1, 15, 13, 0.5, 1),
        ("s", 3, None, 1, 0, 1, 1, 12, 6, 0.5, 1),
        ("s", 2, None, 0, 2, 0, 0, 9, 17, 0.0, 3),
    ]
    assert_same_rows(jobs.team_standings(spark, data_dir), expected)


def test_team_form_keeps_first_duplicate_and_includes_null_rows_in_window(
    spark, tmp_path
):
    game_points = [*enumerate([200, 100, None, *[10] * 9]), (11, 999)]
    stats = [
        {
            "stat_id": stat_id,
            "game_id": f"{game_index:02d}",
            "team_id": 1,
            "points": points,
        }
        for stat_id, (game_index, points) in enumerate(game_points)
    ]
    form_df = jobs.team_form(
        spark,
        write_league(
            tmp_path, games=_build_games(*zip(range(12))), team_game_stats=stats
        ),
    )
    assert_same_rows(
        form_df.select("games_played", "avg_points", "last_10_points", "avg_turnovers"),
        [(12, 390 / 11, 10.0, None)],
    )


def test_rest_matchups_skip_each_teams_first_result(spark, tmp_path):
    games = _build_games(
        (0, 1, 2, 1, 0),
        (9, 1, 3, 1, 0),
        (10, 1, 2, 9, 8),
        (20, 2, 1, 5, 5),
        (30, 3, 1, 8, 2),
    )
    expected = [(1, 3, 1, 1, 1.0, 9.0, 8.0), (3, 3, 2, 1, 0.5, 6.5, 3.5)]
    assert_same_rows(
        jobs.team_rest_matchups(spark, write_league(tmp_path, games=games)), expected
    )
