"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from courtline.functions import parsing
from courtline.functions.names import normalize_name, safe_partition_name
from courtline.functions.ratios import Ratio
from courtline.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from courtline.sources.tables import create_small_dataframe


def _apply_column_function(spark, func, values, data_type=TEXT) -> list:
    df = create_small_dataframe(
        spark, enumerate(values), schema(turn=INT, value=data_type)
    )
    return [
        result for _, result in sorted(df.select("turn", func(col("value"))).collect())
    ]


def test_parses_and_classifies_minutes(spark):
    valid_cases = {
        "16:19": "16.32",
        "0:00": "0",
        "5:7": "5.12",
        "999:99": "1000.65",
        "12": "12",
        "16.315": "16.32",
    }
    valid_cases["0.004" + "9" * 60] = "0"
    malformed = [
        "bad",
        "1:2:3",
        "16:",
        ":19",
        "16.000000:19",
        "1000",
        "12.",
        "-1",
        "1e1",
        "12\n",
        " 12",
        "١٢",
    ]
    assert _apply_column_function(spark, parsing.decimal_minutes, valid_cases) == list(
        map(Decimal, valid_cases.values())
    )
    assert set(
        _apply_column_function(spark, parsing.decimal_minutes, [*malformed, "", None])
    ) == {None}
    assert set(
        _apply_column_function(spark, parsing.classify_minutes_format, malformed)
    ) == {"malformed"}
    assert _apply_column_function(
        spark, parsing.classify_minutes_format, [None, "", "1:1", "1.1"]
    ) == ["did_not_play", "blank", "clock", "number"]


def test_decimal_minutes_rounds_every_seconds_value_correctly(spark):
    expected = [
        (7 + Decimal(seconds) / 60).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        for seconds in range(100)
    ]
    assert (
        _apply_column_function(
            spark, parsing.decimal_minutes, [f"7:{seconds}" for seconds in range(100)]
        )
        == expected
    )


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_dates = ["1999-02-05", "FEB 05, 1999", "Feb 05, 1999", "feb 05, 1999"]
    malformed = [
        "",
        "1999-02-29",
        "1999-2-5",
        "1999-02-05T00",
        "1999-02-05\n",
        "FEB 30, 1999",
        "FEV 05, 1999",
        "FEB 5, 1999",
    ]
    assert set(
        _apply_column_function(spark, parsing.parse_roster_date, valid_dates)
    ) == {datetime.date(1999, 2, 5)}
    assert set(
        _apply_column_function(spark, parsing.parse_roster_date, [*malformed, None])
    ) == {None}
    assert _apply_column_function(spark, parsing.parse_iso_date, valid_dates[:2]) == [
        datetime.date(1999, 2, 5),
        None,
    ]


def test_numeric_parsers_handle_nan_and_null(spark):
    values = [5.0, -(2.0**31), math.nan, None]
    assert _apply_column_function(spark, parsing.count_or_null, values, DOUBLE) == [
        5,
        -(2**31),
        None,
        None,
    ]
    assert _apply_column_function(spark, parsing.count_or_zero, values, DOUBLE) == [
        5,
        -(2**31),
        0,
        0,
    ]
    assert _apply_column_function(
        spark, parsing.parse_shooting_pct, [0.5005, 1.0, math.nan], DOUBLE
    ) == [Decimal("0.501"), 1, None]


def test_home_and_away_flags_are_independent(spark):
    matchups = ["A vs. B", "A vs B", "A VS. B", "A vs", "A @ B", "A vs. @", None]
    assert _apply_column_function(spark, parsing.is_home_matchup, matchups) == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert _apply_column_function(spark, parsing.is_away_matchup, matchups) == [
        False,
        False,
        False,
        False,
        True,
        True,
        False,
    ]


def test_normalize_name_preserves_accents_tabs_and_nonbreaking_spaces(spark):
    names = ["  ANA   Vić ", "Ana Vic", "Ana\tVić", " Ana"]
    assert _apply_column_function(spark, normalize_name, names) == [
        "ana vić",
        "ana vic",
        "ana\tvić",
        " ana",
    ]


def test_partition_names_are_unique_and_path_safe(spark):
    values = ["2023-24", None, "", "NONE", "none", "a/b", "..", "é", "x" * 500]
    names = _apply_column_function(spark, safe_partition_name, values)
    assert names[0] == "2023-24"
    assert len(set(names)) == len(values)
    assert all(
        name.replace("-", "").isalnum() and name.isascii() and len(name) < 100
        for name in names
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**11)), max_size=40
    )
)
@pytest.mark.parametrize("wide", [False, True])
def test_ratio_ordering_and_formatting_match_exact_fractions(
    spark, wide, generated_pairs
):
    near_ties = [
        (10**11, 10**11 + 1),
        (10**11 - 1, 10**11),
        (1, 3),
        (2, 6),
        (-1, 3),
        (1, 20),
        (-1, 20),
        (-1, 21),
    ]
    large_pairs = [(5 * 10**14 + 1, 9 * 10**14)]
    ratio = Ratio.of("top", "bottom").widened() if wide else Ratio.of("top", "bottom")
    df = create_small_dataframe(
        spark, generated_pairs + near_ties + large_pairs, schema(top=LONG, bottom=LONG)
    )
    rows = df.select(
        "*", ratio.sort_key().alias("key"), ratio.signed_text().alias("text")
    ).collect()
    for row in rows:
        exact = Fraction(row.top, row.bottom)
        integer_part, tenths = divmod(math.floor(abs(exact) * 10 + Fraction(1, 2)), 10)
        assert row.text == f"{'-' if exact < 0 else '+'}{integer_part}.{tenths}"
        assert all(
            (row.key < other.key) == (exact < Fraction(other.top, other.bottom))
            for other in rows
        )
