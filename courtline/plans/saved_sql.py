"""Run saved Spark SQL files against the stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import suppress
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from courtline.sources import files
from courtline.sources.schemas import STORED_TABLES
from courtline.sources.tables import read_table, resolve_table_path

SAVED_QUERIES_DIR = Path(__file__).with_name("saved")

# Maps each of the main saved reports to the two average columns it compares.
_COMPARED_MEANS = {
    "hot_cold_players": ("rolling_10_avg", "season_avg"),
    "home_away_splits": ("avg_points_home", "avg_points_away"),
    "rest_days_effect": ("avg_points_back_to_back", "avg_points_with_rest"),
}

# Matches the nodes of a parsed plan that can execute external code.
_EXTERNAL_CODE_PATTERN = re.compile(
    r"logical\.ScriptTransformation|\b(?:reflect|try_reflect|java_method)\]",
    re.IGNORECASE,
)
_TRAILING_SEMICOLON_PATTERN = re.compile(
    r";(?:[;\s]|--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/)*\Z", re.DOTALL
)


def validate_read_only_query(spark: SparkSession, sql_text: str) -> str:
    """Return the SQL in a form that Spark parses as a plain query, rejecting anything that could have side effects."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    if not _EXTERNAL_CODE_PATTERN.search(parser.parsePlan(sql_text).toJSON()):
        for query in (sql_text, _TRAILING_SEMICOLON_PATTERN.sub("", sql_text)):
            with suppress(ParseException):
                parser.parseQuery(query)
                return query
    raise ValueError(
        "A saved SQL file must be a single query, which neither changes anything nor runs other code."
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each stored table in ``data_dir`` as a temporary view with the same name."""
    for table_name in STORED_TABLES:
        if files.exists(spark, resolve_table_path(spark, data_dir, table_name)):
            read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    path: str | Path | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the single query in a SQL file, binding ``parameters`` to its ``:name`` markers."""
    if not path:
        raise ValueError(
            f"Give the path of a SQL file to run, such as {SAVED_QUERIES_DIR / 'hot_cold_players.sql'}."
        )
    query = validate_read_only_query(spark, Path(path).read_text(encoding="utf-8"))
    register_tables(spark, data_dir)
    return spark.sql(query, args=dict(parameters) if parameters else None)


def run_saved_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved SQL versions of the three main reports and union their rankings."""
    ranking_dfs = [
        run_sql_file(spark, data_dir, SAVED_QUERIES_DIR / f"{name}.sql").select(
            lit(name).alias("query_name"),
            "place",
            "player_name",
            col(first_col).alias("first_avg"),
            col(second_col).alias("second_avg"),
        )
        for name, (first_col, second_col) in _COMPARED_MEANS.items()
    ]
    return reduce(DataFrame.unionByName, ranking_dfs)
