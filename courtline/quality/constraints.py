"""Primary key, foreign key and not-null checks for the stored tables, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from courtline.functions.conditions import coalesce_zero
from courtline.sources.schemas import LOADED_TABLES, STORED_TABLES
from courtline.sources.tables import read_table

REQUIRED_COLUMNS = {
    "teams": "team_name",
    "players": "player_name",
    "games": "game_date",
}

# Maps each parent table to the (table, column) pairs that reference its primary key.
FOREIGN_KEYS = {
    "teams": [
        ("players", "team_id"),
        ("games", "home_team_id"),
        ("games", "away_team_id"),
        ("team_game_stats", "team_id"),
    ],
    "players": [
        ("player_game_stats", "player_id"),
        ("player_season_averages", "player_id"),
    ],
    "games": [("player_game_stats", "game_id"), ("team_game_stats", "game_id")],
}


def _build_violation_summary(
    table: str, column: str, rule_kind: str, violations: Column, row_count: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(rule_kind).alias("rule_kind"),
        coalesce_zero(F.sum(violations)).alias("violations"),
        coalesce_zero(F.sum(row_count)).alias("table_rows"),
    )


def _check_key_constraints(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """Validate a table and the foreign keys that reference it by counting rows per key value.

    A single aggregation avoids one join per foreign key, and reduces a skewed key to one row per task.
    """
    primary_key = STORED_TABLES[parent].names[0]
    required_column = REQUIRED_COLUMNS.get(parent)
    foreign_keys = [
        (table, column)
        for table, column in FOREIGN_KEYS.get(parent, [])
        if table in tables
    ]
    is_incomplete = col(required_column).isNull() if required_column else lit(False)
    key_values = (
        tables[parent]
        .select(primary_key, lit(0), is_incomplete)
        .toDF("value", "source", "incomplete")
    )
    for source, (table, column) in enumerate(foreign_keys, start=1):
        key_values = key_values.union(
            tables[table].select(column, lit(source), lit(False))
        )
    key_counts = key_values.groupBy("value").agg(
        count_if("incomplete").alias("incomplete"),
        *[
            count_if(col("source") == source).alias(f"in_{source}")
            for source in range(len(foreign_keys) + 1)
        ],
    )

    pk_count = col("in_0")
    is_null = col("value").isNull()
    summaries = [
        _build_violation_summary(
            parent,
            primary_key,
            "primary_key",
            when(is_null | (pk_count > 1), pk_count),
            pk_count,
        )
    ]
    if required_column:
        summaries.append(
            _build_violation_summary(
                parent, required_column, "not_null", col("incomplete"), pk_count
            )
        )
    for source, (table, column) in enumerate(foreign_keys, start=1):
        fk_count = col(f"in_{source}")
        summaries.append(
            _build_violation_summary(
                table,
                column,
                "foreign_key",
                when(~is_null & (pk_count == 0), fk_count),
                fk_count,
            )
        )
    return key_counts.agg(array(*summaries).alias("findings")).select(
        inline("findings")
    )


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint on the given tables. Null foreign keys are allowed."""
    return reduce(
        DataFrame.unionByName,
        [_check_key_constraints(tables, parent) for parent in tables],
    )


def check_constraints(
    spark: SparkSession, data_dir: str, *, with_averages: bool = False
) -> DataFrame:
    """Count null or duplicate primary keys, nulls in required columns and orphaned foreign keys."""
    table_names = STORED_TABLES if with_averages else LOADED_TABLES
    return count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
