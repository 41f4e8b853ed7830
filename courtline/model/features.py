"""Model features and label. Features use only pre-game data; only the label depends on the game's outcome."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from courtline.functions.conditions import to_indicator, coalesce_zero
from courtline.functions.form import MIN_HISTORY, RECENT_GAMES
from courtline.functions.sides import is_home_team
from courtline.operators.series import scan
from courtline.reports.history import (
    PLAYER_GAME_SERIES,
    days_since_previous,
    frame_sums,
    mean_of,
    series_sums,
)
from courtline.sources.csv_files import read_csv, write_csv
from courtline.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MINUTES,
    TEXT,
    extend_schema,
    schema,
)
from courtline.sources.scratch import materialize_with_metrics
from courtline.sources.tables import count_stats_rows, read_appearances
from courtline.sources.versions import JobOutputs

log = logging.getLogger(__name__)

# The model's feature columns, in order, and its label column.
FEATURE_TYPES = {
    "rolling_10_avg": DOUBLE,
    "season_avg_so_far": DOUBLE,
    "is_home": INT,
    "days_rest": INT,
    "is_back_to_back": INT,
    "hot_cold_diff": DOUBLE,
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)
LABEL = "target_over"

# Features that are exact linear combinations of other features.
DERIVED_FEATURES = {"hot_cold_diff": {"rolling_10_avg": 1, "season_avg_so_far": -1}}

EXTRACT_SCHEMA = schema(
    player_id=LONG,
    player_name=TEXT,
    game_id=TEXT,
    game_date=DATE,
    home_team_id=LONG,
    away_team_id=LONG,
    team_id=LONG,
    points=INT,
    minutes_played=MINUTES,
    stat_id=LONG,
)
FEATURES_SCHEMA = extend_schema(EXTRACT_SCHEMA, **FEATURE_TYPES, **{LABEL: INT})


def with_history_sums(
    appearances: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Add ``days_rest`` and the rolling and cumulative sums, both excluding the current game.

    ``mean_of("prior")`` averages the last ``recent_games`` games, and ``mean_of("past")`` all earlier games.
    """

    def build_trailing_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **frame_sums(window, "prior", -recent_games, -1),
            "days_rest": days_since_previous(window),
        }

    sums = series_sums("past")
    scanned = scan(
        appearances,
        PLAYER_GAME_SERIES,
        trailing=build_trailing_columns,
        lookback=recent_games,
        running=sums,
    )
    return scanned.withColumns(
        {name: col(name) - coalesce_zero(current) for name, current in sums.items()}
    )


def with_features(
    history: DataFrame, is_home: Column, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Derive features from history sums, dropping rows with fewer than ``min_history`` values in the rolling window."""
    rolling_avg = mean_of("prior").value()
    season_avg = mean_of("past").value()
    return history.filter(col("prior_scored") >= min_history).withColumns(
        {
            "rolling_10_avg": rolling_avg,
            "season_avg_so_far": season_avg,
            "is_home": to_indicator(is_home),
            "is_back_to_back": to_indicator(col("days_rest") == 1),
            "hot_cold_diff": rolling_avg - season_avg,
        }
    )


def with_features_and_label(
    history: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Add features and the label for completed games. Null points or a tie with the rolling average count as under."""
    features = with_features(history, is_home_team(), min_history)
    return features.withColumn(
        LABEL, to_indicator(col("points") > col("rolling_10_avg"))
    )


def build_features(
    appearances: DataFrame,
    recent_games: int = RECENT_GAMES,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Append the features and the label to every appearance that has enough history."""
    labelled = with_features_and_label(
        with_history_sums(appearances, recent_games), min_history
    )
    return labelled.select(*appearances.columns, *FEATURE_COLUMNS, LABEL)


def compute_label_distribution(appearances: DataFrame) -> DataFrame:
    """Count rows per label, majority class first, along with the usable and total row counts."""
    is_usable = col("prior_scored") >= MIN_HISTORY
    counts = [
        struct(
            lit(label).alias(LABEL),
            count_if(is_usable & (col(LABEL) == label)).alias("label_rows"),
        )
        for label in (0, 1)
    ]
    return (
        with_features_and_label(with_history_sums(appearances), min_history=0)
        .agg(
            array(*counts).alias("tallies"),
            count_if(is_usable).alias("usable_rows"),
            count("*").alias("all_rows"),
        )
        .select("*", inline("tallies"))
        .filter(col("label_rows") > 0)
        .withColumn("label_share", col("label_rows") / col("usable_rows"))
        .select(LABEL, "label_rows", "label_share", "usable_rows", "all_rows")
        .orderBy(desc("label_rows"), LABEL)
    )


def export_history(
    appearances: DataFrame, outputs: JobOutputs, row_count_bound: int = 0
) -> None:
    """Write the sorted ``extract`` CSV. Sorting on all four columns spreads a skewed player key across files."""
    extract = appearances.select(*EXTRACT_SCHEMA.names)
    exported_count = write_csv(
        extract, outputs["extract"], PLAYER_GAME_SERIES.sort_columns, row_count_bound
    )
    log.info("Exported %d appearances.", exported_count)


def read_extract(outputs: JobOutputs) -> DataFrame:
    return read_csv(outputs["extract"], EXTRACT_SCHEMA)


def export_features(outputs: JobOutputs) -> None:
    """Read the ``extract`` CSV, parsing it only once, and write the ``features`` CSV."""
    extract, metrics = materialize_with_metrics(read_extract(outputs), rows=count("*"))
    usable_count = write_csv(build_features(extract), outputs["features"])
    log.info(
        "Of %d appearances, %d have enough history for the model.",
        metrics["rows"],
        usable_count,
    )


def read_features(outputs: JobOutputs) -> DataFrame:
    return read_csv(outputs["features"], FEATURES_SCHEMA)


def player_game_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every appearance as sorted CSV, and return the rows read back from the files."""
    outputs = JobOutputs.at(spark, out_dir)
    export_history(
        read_appearances(spark, data_dir, season),
        outputs,
        count_stats_rows(spark, data_dir),
    )
    return read_extract(outputs)


def model_features(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the history, derive the features and label from that export, and save them as CSV."""
    outputs = JobOutputs.at(spark, out_dir)
    export_history(
        read_appearances(spark, data_dir, season),
        outputs,
        count_stats_rows(spark, data_dir),
    )
    export_features(outputs)
    return read_features(outputs)


def label_balance(
    spark: SparkSession, data_dir: str, *, season: str | None = None
) -> DataFrame:
    """Report the number of usable rows and their over/under class balance."""
    return compute_label_distribution(read_appearances(spark, data_dir, season))
