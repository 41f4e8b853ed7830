"""Brute-force reference implementations of the numerical algorithms, without the library's optimizations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from courtline.model.features import FEATURE_COLUMNS, LABEL
from courtline.ratings.styles import PROFILE_STATS
from tests.support import expected_frame


def build_design_matrix(df: pd.DataFrame, feature_cols=FEATURE_COLUMNS) -> np.ndarray:
    return np.column_stack([df[list(feature_cols)].to_numpy(float), np.ones(len(df))])


def predict_probabilities(
    df: pd.DataFrame, weights: np.ndarray, feature_cols=FEATURE_COLUMNS
) -> np.ndarray:
    return np.exp(
        -np.logaddexp(0, -(build_design_matrix(df, feature_cols) * weights).sum(axis=1))
    )


def fit_logistic_weights(
    df: pd.DataFrame, feature_cols=FEATURE_COLUMNS, l2_penalty: float = 1.0
) -> np.ndarray:
    """Return the fitted coefficients followed by the intercept, asserting that the gradient is near zero."""
    x = build_design_matrix(df, feature_cols)
    penalty_matrix = np.diag([l2_penalty] * len(feature_cols) + [0.0])
    weights = np.zeros(len(penalty_matrix))
    for _ in range(80):
        p = predict_probabilities(df, weights, feature_cols)
        gradient = x.T @ (p - df[LABEL].to_numpy()) + penalty_matrix @ weights
        weights -= (
            np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty_matrix, gradient) / 2
        )
    assert np.abs(gradient).max() < 1e-6
    return weights


def mean_log_loss(df: pd.DataFrame, p: np.ndarray) -> float | None:
    return (
        float(-np.log(np.where(df[LABEL] == 1, p, 1 - p)).mean()) if len(df) else None
    )


def pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(signs.mean() + 1) / 2 if signs.size else None


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = expected_frame(data_dir, "split_features")
    return df[df.split_name == "train"], df[df.split_name == "test"]


def scored_test_rows(data_dir: str) -> pd.DataFrame:
    train, test = load_train_test_split(data_dir)
    return test.assign(
        probability=predict_probabilities(test, fit_logistic_weights(train))
    )


def compute_elo_history(team_games: list[dict]) -> list[tuple]:
    ratings, history = defaultdict(lambda: 1500.0), []
    for date in sorted({game["game_date"] for game in team_games}):
        deltas_by_team = defaultdict(list)
        for game in (game for game in team_games if game["game_date"] == date):
            expected_score = 1 / (
                1
                + 10
                ** ((ratings[game["opponent_id"]] - ratings[game["team_id"]]) / 400)
            )
            outcome = (
                0.5
                if game["scored"] == game["allowed"]
                else game["scored"] > game["allowed"]
            )
            deltas_by_team[game["team_id"]].append(20 * (outcome - expected_score))
        for team, deltas in deltas_by_team.items():
            history.append(
                (team, date, len(deltas), ratings[team], ratings[team] + sum(deltas))
            )
            ratings[team] += sum(deltas)
    return history


def fit_ridge_ratings(team_games: list[dict]) -> list[tuple]:
    ratings = []
    for season in {game["season"] for game in team_games} - {None}:
        season_games = [game for game in team_games if game["season"] == season]
        teams = sorted({game["team_id"] for game in season_games})
        x = np.array(
            [
                [
                    game[key] == team
                    for key in ("team_id", "opponent_id")
                    for team in teams
                ]
                for game in season_games
            ]
        )
        scores = np.array([game["scored"] for game in season_games], dtype=float)
        effects = np.linalg.solve(
            x.T @ x.astype(float) + 10 * np.eye(x.shape[1]),
            x.T @ (scores - scores.mean()),
        )
        offense, defense = (effects + scores.mean()).reshape(2, -1).tolist()
        ratings += zip(
            [season] * len(teams), teams, x.sum(axis=0).tolist(), offense, defense
        )
    return ratings


def compute_adjusted_averages(appearances: list[dict]) -> list[tuple]:
    valid_rows = [
        row
        for row in appearances
        if None not in (row["opponent_id"], row["points"]) and row["points"] >= 0
    ]
    player_ids, player_idx = np.unique(
        [row["player_id"] for row in valid_rows], return_inverse=True
    )
    _, opponent_idx = np.unique(
        [row["opponent_id"] for row in valid_rows], return_inverse=True
    )
    points = np.array([row["points"] for row in valid_rows])
    opponent_factors = np.ones(opponent_idx.max() + 1)
    game_counts = np.bincount(player_idx)
    totals = np.bincount(player_idx, points)
    for _ in range(3000):
        adjusted_avgs = totals / np.bincount(player_idx, opponent_factors[opponent_idx])
        opponent_factors = (1000 + np.bincount(opponent_idx, points)) / (
            1000 + np.bincount(opponent_idx, adjusted_avgs[player_idx])
        )
    return list(
        zip(
            player_ids.tolist(),
            game_counts.tolist(),
            (totals / game_counts).tolist(),
            adjusted_avgs.tolist(),
        )
    )


def compute_standardized_profiles(data_dir: str) -> pd.DataFrame:
    df = expected_frame(data_dir, "appearances").dropna(
        subset=[*PROFILE_STATS, "minutes_played"]
    )
    totals = (
        df[df.minutes_played > 0]
        .groupby("player_id")[[*PROFILE_STATS, "minutes_played"]]
        .sum()
    )
    totals = totals[totals.minutes_played >= 100].astype(float)
    rates = totals[list(PROFILE_STATS)].div(totals.minutes_played, axis=0)
    return ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0.0)


def nearest(ids: np.ndarray, points: np.ndarray, k: int) -> list[tuple]:
    """Return (id, rank, neighbor id, distance) for each point's k nearest neighbors by comparing all pairs."""
    results = []
    for query_id, point in zip(ids.tolist(), points, strict=True):
        ranked = sorted(
            zip(
                np.linalg.norm(points - point, axis=1).tolist(),
                ids.tolist(),
                strict=True,
            )
        )
        neighbors = [
            (distance, neighbor_id)
            for distance, neighbor_id in ranked[: k + 1]
            if neighbor_id != query_id
        ][:k]
        results += [
            (query_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(neighbors, start=1)
        ]
    return results


def lowest_cluster_cost(
    points: np.ndarray, num_clusters: int, restarts: int = 200
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = rng.choice(points, num_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centers = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
