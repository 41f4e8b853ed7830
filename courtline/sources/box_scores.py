"""Parse raw box score responses into player lines and team lines.

A valid payload is ``{"resultSets": [players, teams]}``, where each result set has ``headers`` and a
``rowSet`` of value lists. Headers can appear in any order, and some can be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    posexplode,
    replace,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType

from courtline.functions.conditions import coalesce_zero
from courtline.functions.parsing import first_failure_reason
from courtline.session import run_concurrently
from courtline.sources.schemas import DOUBLE, INT, LONG, TEXT
from courtline.sources.scratch import materialize
from courtline.sources.tables import ensure_min_parallelism, read_table
from courtline.sources.versions import JobOutputs

# Maps each output column to its payload header and data type.
_COLUMNS = {
    "team_id": ("TEAM_ID", LONG),
    "player_id": ("PLAYER_ID", LONG),
    "player_name": ("PLAYER_NAME", TEXT),
    "mins": ("MIN", TEXT),
    "pts": ("PTS", INT),
    "reb": ("REB", INT),
    "ast": ("AST", INT),
    "stl": ("STL", INT),
    "blk": ("BLK", INT),
    "tov": ("TO", INT),
    "plus_minus": ("PLUS_MINUS", INT),
    "fg_pct": ("FG_PCT", DOUBLE),
    "fg3_pct": ("FG3_PCT", DOUBLE),
}
RESULT_SETS = ("player", "team")

_BODY_SCHEMA = "resultSets array<string>, faulty_text string"
_RESULT_SET_SCHEMA = "headers array<string>, rowSet array<string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "faulty_text",
}
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``result_sets`` (each result set as a JSON string) and a rejection ``reason`` for invalid responses.

    ``from_json`` ignores content after the first value and returns partial results for malformed JSON.
    A payload must therefore be exactly one element when wrapped in an array, and must not be flagged
    as a corrupt record.
    """
    parsed_responses = responses.withColumn(
        "body", from_json("payload", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    payload_without_nan = replace("payload", lit("NaN"), lit("0"))
    is_single_value = json_array_length(
        concat(lit("["), payload_without_nan, lit(",0]"))
    ).eqNullSafe(2)
    is_corrupt = col("body.faulty_text").isNotNull()
    result_sets = col("body.resultSets")
    reason = first_failure_reason(
        http_status=~col("http_status").eqNullSafe(200),
        no_payload=col("payload").isNull(),
        broken_json=~is_single_value
        | (is_corrupt & try_parse_json(payload_without_nan).isNull()),
        result_sets=is_corrupt
        | (coalesce_zero(array_size(result_sets)) < len(RESULT_SETS)),
    )
    return parsed_responses.select(
        *responses.columns, result_sets.alias("result_sets"), reason.alias("reason")
    )


def _cast_value(raw_value: Column, data_type: DataType) -> Column:
    """Cast a value to ``data_type``. Numeric types accept 5, 5.0 or "5"; non-numeric text becomes null."""
    if data_type == TEXT:
        return raw_value
    numeric_text = when(raw_value.rlike(_NUMBER_PATTERN), raw_value)
    return (
        numeric_text.try_cast(DOUBLE)
        if data_type == DOUBLE
        else numeric_text.try_cast("decimal(20,0)").try_cast(data_type)
    )


def explode_box_score_lines(parsed_responses: DataFrame) -> DataFrame:
    """Return one typed row per box score line in the valid responses, including players who did not play."""
    result_sets = parsed_responses.filter(col("reason").isNull()).select(
        "response_id",
        "game_id",
        posexplode(F.slice("result_sets", 1, len(RESULT_SETS))).alias(
            "set_index", "text"
        ),
    )
    parsed_sets = result_sets.withColumn(
        "parsed", from_json("text", _RESULT_SET_SCHEMA)
    )
    header_indices = array(
        *[
            array_position("parsed.headers", header) - 1
            for header, _ in _COLUMNS.values()
        ]
    )
    lines = (
        parsed_sets.withColumn("places", header_indices.cast("array<int>"))
        .select(
            "response_id",
            "game_id",
            "set_index",
            "places",
            posexplode("parsed.rowSet").alias("index", "line"),
        )
        .withColumn("cells", from_json("line", "array<string>"))
    )
    return lines.select(
        "response_id",
        get(lit(list(RESULT_SETS)), col("set_index")).alias("result_set"),
        (col("index") + 1).alias("line_number"),
        "game_id",
        *[
            _cast_value(get("cells", col("places")[column_index]), data_type).alias(
                name
            )
            for column_index, (name, (_, data_type)) in enumerate(_COLUMNS.items())
        ],
    )


def scan_box_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse responses into player and team tables, and quarantine invalid responses."""
    outputs = JobOutputs.at(spark, out_dir)
    responses = ensure_min_parallelism(
        read_table(spark, data_dir, "box_score_responses")
    )
    is_invalid = col("reason").isNotNull()
    parsed_responses = materialize(
        parse_responses(responses).withColumn(
            "payload", when(is_invalid, col("payload"))
        )
    )
    lines = explode_box_score_lines(parsed_responses)
    player_lines, team_lines, _ = run_concurrently(
        spark,
        lambda: outputs["player_lines"].replace(
            lines.filter(col("result_set") == "player")
        ),
        lambda: outputs["team_lines"].replace(
            lines.filter(col("result_set") == "team")
        ),
        lambda: outputs["quarantine/responses"].replace(
            parsed_responses.filter(is_invalid).drop("result_sets")
        ),
    )
    return player_lines.unionByName(team_lines)
