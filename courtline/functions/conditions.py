"""Null-handling helpers for predicates and indicator columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def null_safe_isin(value: Column, choices: Collection) -> Column:
    """Like ``isin``, but ``None`` in ``choices`` matches null."""
    matches_non_null = value.isin([choice for choice in choices if choice is not None])
    return matches_non_null | value.isNull() if None in choices else matches_non_null
