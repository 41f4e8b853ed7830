"""Parse raw feed values into typed columns. Invalid values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    floor,
    isnan,
    lit,
    lpad,
    substring_index,
    upper,
    when,
)

from courtline.functions.ratios import from_hundredths
from courtline.sources.schemas import MINUTES, PROPORTION

# The patterns end in \z because $ would also accept a trailing newline.
_CLOCK_MINUTES = r"\A[0-9]{1,3}:[0-9]{1,2}\z"
_PLAIN_MINUTES = r"\A[0-9]{1,3}(\.[0-9]+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SPELLED_DATE = r"\A[A-Za-z]{3} [0-9]{2}, [0-9]{4}\z"
_POUNDS = r"\A[0-9]{1,9}\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def classify_minutes_format(mins: Column) -> Column:
    """Classify time played as did_not_play, blank, clock (16:19), number (16.3) or malformed."""
    return (
        when(mins.isNull(), "did_not_play")
        .when(mins == "", "blank")
        .when(mins.rlike(_CLOCK_MINUTES), "clock")
        .when(mins.rlike(_PLAIN_MINUTES), "number")
        .otherwise("malformed")
    )


def has_malformed_minutes(mins: Column) -> Column:
    return classify_minutes_format(mins) == "malformed"


def decimal_minutes(mins: Column) -> Column:
    """Parse MM:SS or a number as minutes, rounded half up to two decimal places. Other formats become null."""
    whole_minutes = substring_index(mins, ":", 1).try_cast("int")
    seconds = substring_index(mins, ":", -1).try_cast("int")
    clock_minutes = from_hundredths(
        whole_minutes * 100 + floor((seconds * 100 + 30) / 60)
    )
    return when(mins.rlike(_CLOCK_MINUTES), clock_minutes.cast(MINUTES)).when(
        mins.rlike(_PLAIN_MINUTES), mins.try_cast(MINUTES)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, such as 1999-02-05."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_roster_date(text: Column) -> Column:
    """Parse a valid date formatted like 1999-02-05 or FEB 05, 1999 (case-insensitive)."""
    month = find_in_set(upper(text.substr(1, 3)), lit(_MONTHS))
    iso_text = concat_ws(
        "-", text.substr(9, 4), lpad(month.cast("string"), 2, "0"), text.substr(5, 2)
    )
    return parse_iso_date(when(text.rlike(_SPELLED_DATE), iso_text).otherwise(text))


def parse_weight_pounds(text: Column) -> Column:
    """Parse a weight in pounds from a digits-only string."""
    return when(text.rlike(_POUNDS), text.try_cast("int"))


def count_or_null(value: Column) -> Column:
    """Cast a float count to an integer, treating NaN as null."""
    return when(~isnan(value), value.try_cast("int"))


def count_or_zero(value: Column) -> Column:
    return coalesce(count_or_null(value), lit(0))


def parse_shooting_pct(value: Column) -> Column:
    """Cast a float proportion to a decimal, rounded half up to three places, treating NaN as null."""
    return when(~isnan(value), value.try_cast(PROPORTION))


def is_home_matchup(matchup: Column) -> Column:
    """Check for ``vs`` followed by any character, as in ``AAAA vs. BBBB``. Never returns null."""
    return coalesce(matchup.rlike("(?s)vs."), lit(False))


def is_away_matchup(matchup: Column) -> Column:
    """Check for ``@``. This is independent of the home check: a matchup can match both or neither."""
    return coalesce(matchup.contains("@"), lit(False))


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(
        *[when(condition, reason) for reason, condition in failure_conditions.items()]
    )
