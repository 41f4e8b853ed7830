"""Streaming player tables: form, corrected averages and over/under predictions.

State is stored in a table with one bounded row per key, and each micro-batch is aggregated with
DataFrame operations before being merged into it. A per-key state function would instead send all
rows for a skewed player key through a single task.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, isnull, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.conditions import to_indicator, coalesce_zero
from courtline.functions.form import form_status
from courtline.functions.parsing import count_or_zero
from courtline.model.features import LABEL, with_history_sums, with_features_and_label
from courtline.model.fitting import fit_logistic
from courtline.model.linear import LinearModel, load_model, save_model, with_predictions
from courtline.model.periods import read_period
from courtline.operators.dealing import Partitioner
from courtline.reports.history import (
    SUMMARY_SCHEMA,
    mean_of,
    merge_histories,
    summarize_history,
    with_latest_form,
)
from courtline.session import run_concurrently
from courtline.sources import files
from courtline.sources.feeds import LINE_KEY, filter_attributed_lines
from courtline.sources.schemas import (
    DATE,
    DOUBLE,
    HEADLINE_COUNTS,
    INT,
    LONG,
    SCHEMAS,
    TEXT,
    extend_schema,
    schema,
)
from courtline.sources.scratch import materialize, staged
from courtline.sources.tables import (
    join_appearances,
    read_appearances,
    read_table,
    read_tables,
    create_small_dataframe,
)
from courtline.sources.versions import JobOutputs
from courtline.streaming.runtime import REPLAY_BATCHES, FeedStream
from courtline.streaming.sinks import InsertOnlyTable, SnapshotTable, UpsertTable

FORM_SCHEMA = extend_schema(
    SUMMARY_SCHEMA,
    last_date=DATE,
    season_avg=DOUBLE,
    rolling_10_avg=DOUBLE,
    status=TEXT,
)
PREDICTIONS_SCHEMA = schema(
    stat_id=LONG, player_id=LONG, game_date=DATE, **{LABEL: INT}, probability=DOUBLE
)

_PENDING_SCHEMA = schema(stat_id=LONG, game_id=TEXT, player_id=LONG, points=INT)
_TOTAL_COLUMNS = ("games_played", "refetched_games", *HEADLINE_COUNTS)
_CURRENT_LINES_SCHEMA = schema(
    game_id=TEXT,
    team_id=LONG,
    player_id=LONG,
    first_seq=LONG,
    last_seq=LONG,
    **dict.fromkeys(HEADLINE_COUNTS, INT),
)
_AVERAGES_SCHEMA = schema(
    player_id=LONG,
    **dict.fromkeys(_TOTAL_COLUMNS, LONG),
    **{f"avg_{stat}": DOUBLE for stat in HEADLINE_COUNTS},
)


class _AppearanceStream(FeedStream):
    """A stream of player stats that buffers rows until their player and game exist in ``data_dir``.

    Pending rows are retried on every batch, on startup, and by :meth:`retry_held_rows`.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str | None = None,
        out_dir: str | None = None,
        *,
        data_dir: str,
    ) -> None:
        super().__init__(spark, landing_dir, out_dir)
        self.data_dir = data_dir
        self.held = SnapshotTable(
            JobOutputs(spark, f"{self.outputs.root}/held_stats/{self.name}"),
            _PENDING_SCHEMA,
        )
        self._retries = f"{self.outputs.root}/retries/{self.name}"

    def changes(self) -> DataFrame:
        return self.arrivals("player_game_stats").unionByName(
            self._files_in(self._retries, "player_game_stats")
        )

    def retry_held_rows(self) -> None:
        """Write an empty file to trigger a batch if any pending row now has a matching player and game."""
        dimension_dfs = read_tables(self.spark, self.data_dir, "players", "games")
        if not join_appearances(self.held.read(), *dimension_dfs).isEmpty():
            create_small_dataframe(
                self.spark, [], SCHEMAS["player_game_stats"]
            ).write.mode("append").parquet(self._retries)

    def start(self, every: str | None = None) -> StreamingQuery:
        files.create_folder(self.spark, self._retries)
        self.retry_held_rows()
        return super().start(every)

    @contextmanager
    def _appearances(self, stats: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield new and pending rows joined to players and games, then save unmatched rows for retry.

        A join in the streaming query itself would never see games written after the query started.
        """
        players, games = read_tables(self.spark, self.data_dir, "players", "games")
        candidates = stats.select(*_PENDING_SCHEMA.names).unionByName(
            self.held.read(before=batch_id)
        )
        partitioner = Partitioner.of(candidates)
        game_lookup = games.select("game_id", "game_date", "home_team_id")
        player_lookup = players.select(
            "player_id", "team_id", lit(True).alias("has_player")
        )
        with_games = partitioner.deal_and_join(
            candidates.dropna(subset=["game_id", "player_id"]),
            game_lookup,
            "game_id",
            "left",
        )
        joined_df = partitioner.look_up(with_games, player_lookup, "player_id", "left")
        is_unmatched = isnull("game_date") | isnull("has_player")
        with staged(joined_df, self.spark) as staged_df:
            yield staged_df.filter(~is_unmatched).drop("has_player")
            self.held.replace(staged_df.filter(is_unmatched), batch_id)


class FormTracker(_AppearanceStream):
    """Incrementally updates each player's form. Late-arriving games are ordered by game date."""

    name = "player_form"

    @property
    def form(self) -> UpsertTable:
        return UpsertTable(self.outputs["player_form"], FORM_SCHEMA, ["player_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._appearances(batch_df, batch_id) as appearances:
            previous_form = self.form.read(before=batch_id, keys=appearances)
            merged_df = with_latest_form(
                merge_histories(previous_form, summarize_history(appearances))
            )
            form_columns = {
                "season_avg": mean_of("all").value(),
                "rolling_10_avg": mean_of("recent").value(),
                "status": form_status(mean_of("recent") - mean_of("all")),
            }
            self.form.upsert(merged_df.withColumns(form_columns), batch_id)

    def result(self) -> DataFrame:
        return self.form.read().drop("all_points", "all_scored", "latest")


class OverUnderScorer(_AppearanceStream):
    """Scores appearances with the ``model`` saved in ``out_dir``. Dates must arrive complete and in order.

    Stored games up to ``history_until`` seed the initial state; the input must contain only later games.
    A pending row is scored once it is matched, and from then on counts towards its player's history.
    """

    name = "over_under"
    # A size limit could split one game date across batches.
    max_batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str | None = None,
        out_dir: str | None = None,
        *,
        data_dir: str,
        history_until: datetime.date,
    ) -> None:
        super().__init__(spark, landing_dir, out_dir, data_dir=data_dir)
        self.history_until = history_until

    @cached_property
    def model(self) -> LinearModel:
        model = load_model(self.outputs["model"])
        if model is None:
            raise ValueError(
                f"The latest training in {self.outputs.root} produced no model to score with."
            )
        return model

    @property
    def histories(self) -> UpsertTable:
        return UpsertTable(
            self.outputs["player_histories"], SUMMARY_SCHEMA, ["player_id"]
        )

    @property
    def predictions(self) -> InsertOnlyTable:
        return InsertOnlyTable(
            self.outputs["live_predictions"], PREDICTIONS_SCHEMA, ["stat_id"]
        )

    def seed(self) -> None:
        """Initialize player histories from games up to ``history_until``, unless they already exist."""
        if self.histories.folder.find_current() is None:
            historical_df = read_appearances(self.spark, self.data_dir).filter(
                col("game_date") <= self.history_until
            )
            self.histories.upsert(summarize_history(historical_df), batch_id=-1)

    def start(self, every: str | None = None) -> StreamingQuery:
        self.seed()
        return super().start(every)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            self._appearances(batch_df, batch_id) as appearances,
            staged(
                self.histories.read(before=batch_id, keys=appearances), self.spark
            ) as summaries,
        ):
            run_concurrently(
                self.spark,
                lambda: self.predictions.insert(
                    with_predictions(
                        compute_incremental_features(appearances, summaries), self.model
                    )
                ),
                lambda: self.histories.upsert(
                    merge_histories(summaries, summarize_history(appearances)), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return compute_daily_metrics(self.predictions.read())


def compute_daily_metrics(predictions: DataFrame) -> DataFrame:
    """Return the prediction count, positive label count, mean probability and Brier score per game date."""
    return predictions.groupBy("game_date").agg(
        count("*").alias("scored_rows"),
        F.sum(LABEL).alias("over_rows"),
        avg("probability").alias("avg_probability"),
        avg((col("probability") - col(LABEL)) ** 2).alias("brier_score"),
    )


def compute_incremental_features(
    appearances: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Compute features for new appearances from history summaries, matching a full recomputation.

    The most recent summarized games are prepended as lookback rows, and older games are added as totals.
    """
    lookback_df = summaries.select(
        "player_id", inline("latest"), lit(True).alias("is_run_up")
    )
    older_totals = with_latest_form(summaries).select(
        "player_id",
        (col("all_points") - col("recent_points")).alias("older_points"),
        (col("all_scored") - col("recent_scored")).alias("older_scored"),
    )
    cumulative_columns = {
        "past_points": col("past_points") + coalesce_zero(col("older_points")),
        "past_scored": col("past_scored") + coalesce_zero(col("older_scored")),
    }
    history = with_history_sums(
        appearances.unionByName(lookback_df, allowMissingColumns=True)
    )
    return with_features_and_label(
        history.filter(col("is_run_up").isNull())
        .join(older_totals, "player_id", "left")
        .withColumns(cumulative_columns)
    )


class CorrectedAveragesTracker(FeedStream):
    """Maintains averages over each player's latest stat lines. A correction retracts the line it replaces."""

    name = "corrected_averages"

    @property
    def lines(self) -> UpsertTable:
        return UpsertTable(
            self.outputs["current_lines"], _CURRENT_LINES_SCHEMA, LINE_KEY
        )

    @property
    def averages(self) -> UpsertTable:
        return UpsertTable(
            self.outputs["corrected_averages"], _AVERAGES_SCHEMA, ["player_id"]
        )

    def changes(self) -> DataFrame:
        return filter_attributed_lines(self.arrivals("player_line_feed")).select(
            *LINE_KEY,
            col("src_seq").alias("first_seq"),
            col("src_seq").alias("last_seq"),
            *[
                count_or_zero(col(source_col)).alias(stat)
                for stat, source_col in HEADLINE_COUNTS.items()
            ],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_lines = self.lines.read(before=batch_id, keys=batch_df).withColumn(
            "was_counted", lit(True)
        )
        with staged(
            _compute_line_deltas(
                batch_df.unionByName(previous_lines, allowMissingColumns=True)
            ),
            self.spark,
        ) as updated_lines:
            deltas = updated_lines.select(
                "player_id",
                *[col(f"{name}_shift").alias(name) for name in _TOTAL_COLUMNS],
            )
            previous_totals = self.averages.read(before=batch_id, keys=updated_lines)
            totals = (
                deltas.unionByName(previous_totals.select(*deltas.columns))
                .groupBy("player_id")
                .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
                .withColumns(
                    {
                        f"avg_{stat}": col(stat) / col("games_played")
                        for stat in HEADLINE_COUNTS
                    }
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.averages.upsert(totals, batch_id),
                lambda: self.lines.upsert(updated_lines, batch_id),
            )

    def result(self) -> DataFrame:
        return self.averages.read().drop(*HEADLINE_COUNTS)


def _compute_line_deltas(line_versions: DataFrame) -> DataFrame:
    """Return each stat line's latest values and its deltas from the version flagged ``was_counted``."""

    def compute_delta(current: Column, previous: Column) -> Column:
        return current - coalesce_zero(F.sum(when(col("was_counted"), previous)))

    latest_values = {stat: max_by(stat, "last_seq") for stat in HEADLINE_COUNTS}
    deltas = {
        "games_played": compute_delta(lit(1), lit(1)),
        "refetched_games": compute_delta(
            to_indicator(F.min("first_seq") != F.max("last_seq")),
            to_indicator(col("first_seq") != col("last_seq")),
        ),
        **{
            stat: compute_delta(value, col(stat))
            for stat, value in latest_values.items()
        },
    }
    return line_versions.groupBy(*LINE_KEY).agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        *[value.alias(stat) for stat, value in latest_values.items()],
        *[delta.alias(f"{name}_shift") for name, delta in deltas.items()],
    )


def stream_player_form(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the stored stats in load order through the form tracker, and return the form table."""
    feeds = {"player_game_stats": read_table(spark, data_dir, "player_game_stats")}
    return FormTracker(spark, data_dir=data_dir).replay(feeds, col("stat_id"), batches)


def stream_corrected_averages(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the player line feed, and return averages with all corrections applied."""
    feeds = {"player_line_feed": read_table(spark, data_dir, "player_line_feed")}
    return CorrectedAveragesTracker(spark).replay(feeds, col("src_seq"), batches)


def stream_score_over_under(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Train the model, replay games after the training cutoff through the scorer, and return daily metrics."""
    split = read_period(spark, data_dir).split()
    if not split.train.has_both_labels:
        return compute_daily_metrics(
            create_small_dataframe(spark, [], PREDICTIONS_SCHEMA)
        )
    scorer = OverUnderScorer(spark, data_dir=data_dir, history_until=split.cutoff)
    holdout_df = read_appearances(spark, data_dir).filter(
        col("game_date") > split.cutoff
    )
    replay_df, _, _ = run_concurrently(
        spark,
        lambda: materialize(
            holdout_df.select(*SCHEMAS["player_game_stats"].names, "game_date")
        ),
        lambda: save_model(fit_logistic(split.train.rows), scorer.outputs["model"]),
        scorer.seed,
    )
    return scorer.replay({"player_game_stats": replay_df}, col("game_date"), batches)
