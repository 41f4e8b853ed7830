"""Elo rating history across all game dates.

Each date depends on all earlier dates, so sequential processing would need one Spark job per date.
Instead, all teams replay their schedules in parallel against their opponents' ratings from the previous
iteration, until convergence (waveform relaxation). After n iterations the first n dates are exact, and
because one game changes a rating only slightly, several seasons converge in about twenty iterations.

Games are pre-aggregated by team and date, so a team's replay takes one step per date regardless of the
number of games. Between iterations a team's ratings are stored in one row, whose size is bounded by the
number of dates. Each iteration shuffles the matchups only once, from the opponent key to the team key.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    transform,
)

from courtline.operators.joins import join_summary, cache_partitioned
from courtline.reports.results import has_valid_result, unpivot_games_by_team
from courtline.sources.scratch import drop_materialized, materialize_with_metrics
from courtline.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
TOLERANCE = 1e-8

_TEAM_DATE_KEY = ["team_id", "game_date"]


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating (``start``), K-factor (``stake``) and rating gap for 10:1 odds (``spread``)."""

    start: float = 1500.0
    stake: float = 20.0
    spread: float = 400.0

    def expectations(self, matchups: DataFrame) -> DataFrame:
        """Aggregate actual ``wins`` and ``expected`` wins at the estimated ratings, by team and date.

        ``slope`` is the derivative of expected wins with respect to the team's own rating.
        Decimal sums are independent of row order, so a converged date does not drift between iterations.
        """

        def sum_over_games(per_game: Column) -> Column:
            return F.sum((col("games") * per_game).cast("decimal(28,15)")).cast(
                "double"
            )

        win_prob = 1 / (1 + 10.0 ** ((col("opposing") - col("guess")) / self.spread))
        return matchups.groupBy(*_TEAM_DATE_KEY).agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            F.max("guess").alias("guess"),
            sum_over_games(win_prob).alias("expected"),
            (
                sum_over_games(win_prob * (1 - win_prob))
                * F.log(lit(10.0))
                / self.spread
            ).alias("slope"),
        )

    def replay(self, daily_totals: DataFrame) -> DataFrame:
        """Apply each team's Elo updates in date order, linearizing expected wins around its estimated rating.

        Returns one row per team with its ``dates``, the ``games`` on each, its ``ratings`` before each
        date and after the last, and the maximum absolute change from the estimates (``moved``).
        """

        def append_next_rating(ratings: Column, day: Column) -> Column:
            rating = element_at(ratings, -1)
            expected_wins = least(
                greatest(day.expected + day.slope * (rating - day.guess), lit(0.0)),
                day.games,
            )
            return concat(
                ratings, array(rating + self.stake * (day.wins - expected_wins))
            )

        sorted_days = sort_array(
            collect_list(
                struct("game_date", "games", "wins", "guess", "expected", "slope")
            )
        )
        deltas = transform(
            "days", lambda day, index: F.abs(get("ratings", index) - day.guess)
        )
        return (
            daily_totals.groupBy("team_id")
            .agg(sorted_days.alias("days"))
            .withColumn(
                "ratings", aggregate("days", array(lit(self.start)), append_next_rating)
            )
            .select(
                "team_id", "days.game_date", "days.games", "ratings", array_max(deltas)
            )
            .toDF("team_id", "dates", "games", "ratings", "moved")
        )


def _with_rating_estimates(
    matchups: DataFrame, history: DataFrame, team_date_count: int
) -> DataFrame:
    """Add both teams' pre-game ratings from ``history``, using ``team_date_count`` as the join's size hint."""
    rating_before = get(
        "ratings", array_position("dates", col("game_date")).cast("int") - 1
    )
    for join_key, rating_column in (("opponent_id", "opposing"), ("team_id", "guess")):
        rating_lookup = history.select(
            col("team_id").alias(join_key), "dates", "ratings"
        )
        matchups = (
            join_summary(matchups, rating_lookup, [join_key], team_date_count)
            .withColumn(rating_column, rating_before)
            .drop("dates", "ratings")
        )
    return matchups


def _explode_history(history: DataFrame) -> DataFrame:
    return history.select("*", posexplode("dates").alias("turn", "game_date")).select(
        "team_id",
        "game_date",
        get("games", col("turn")).alias("games_played"),
        get("ratings", col("turn")).alias("rating_before"),
        get("ratings", col("turn") + 1).alias("rating_after"),
    )


def compute_rating_history(
    games: DataFrame, elo: EloConfig = EloConfig(), max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute each team's rating before and after every date on which it has a result.

    All games on a date use the ratings from before that date. There is no home advantage and no reset
    between seasons. Raises ``ArithmeticError`` if the ratings do not converge within ``max_iterations``.
    """
    outcome = (signum(col("scored").cast("long") - col("allowed")) + 1) / 2
    pairs, pair_metrics = materialize_with_metrics(
        unpivot_games_by_team(games.filter(has_valid_result()))
        .groupBy(*_TEAM_DATE_KEY, "opponent_id")
        .agg(count("*").alias("games"), F.sum(outcome).alias("wins")),
        rows=count("*"),
    )
    with cache_partitioned(pairs, ["opponent_id"], pair_metrics["rows"]) as by_opponent:
        matchups, stale_histories = (
            pairs.withColumns({"guess": lit(elo.start), "opposing": lit(elo.start)}),
            [],
        )
        for iteration in range(1, max_iterations + 1):
            history, metrics = materialize_with_metrics(
                elo.replay(elo.expectations(matchups)),
                moved=F.max("moved"),
                days=F.sum(size("dates")),
            )
            drop_materialized(*stale_histories)
            log.debug(
                "Sweep %d moved ratings by at most %s.", iteration, metrics["moved"]
            )
            if metrics["moved"] is None or metrics["moved"] <= TOLERANCE:
                return _explode_history(history)
            matchups, stale_histories = _with_rating_estimates(
                by_opponent, history, metrics["days"]
            ), [history]
    raise ArithmeticError(f"The Elo ratings did not settle in {max_iterations} sweeps.")


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating by date, using only results up to that date."""
    return compute_rating_history(read_table(spark, data_dir, "games"))
