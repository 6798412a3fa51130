"""Naive reference implementations of logic that is hard to express in SQL, and their test data."""

import random
from statistics import fmean

import numpy as np


def make_game(
    game_id, winner, loser, season=2024, day=1, venue="N", league=1, scores=(70, 60)
):
    """Build a ``season_games`` or ``tourney_games`` row."""
    return game_id, league, season, day, winner, scores[0], loser, scores[1], venue


def random_games(num_games, teams, seasons, league=1, seed=0):
    """Generate unordered games, including same-day games, invalid venues and duplicate rows."""
    rng = random.Random(seed)
    games = [
        make_game(
            league * 100_000 + i,
            *rng.sample(range(teams), 2),
            season=rng.choice(seasons),
            day=rng.randrange(12),
            venue=rng.choice(["H", "A", "N", "h", None]),
            league=league,
        )
        for i in range(num_games)
    ]
    return games + rng.choices(games, k=num_games // 10)


def simulate_elo(games, k_factor=32, home_advantage=100, carryover=0.75):
    """Return the expected rows of ``elo_ratings`` and ``elo_game_odds``."""
    season_end_ratings, game_odds = [], []
    for league in {row[1] for row in games}:
        league_games = sorted(
            (row for row in games if row[1] == league), key=lambda row: (row[3], row[0])
        )
        ratings, games_played = {}, 0
        for season in sorted({row[2] for row in league_games}):
            mean = fmean(ratings.values() or [1500])
            ratings = {
                team: mean + carryover * (rating - mean)
                for team, rating in ratings.items()
            }
            for row in (row for row in league_games if row[2] == season):
                winner, loser = row[4], row[6]
                pregame_ratings = ratings.setdefault(
                    winner, 1500.0
                ), ratings.setdefault(loser, 1500.0)
                rating_diff = (
                    pregame_ratings[0]
                    - pregame_ratings[1]
                    + {"H": home_advantage, "A": -home_advantage}.get(row[8], 0)
                )
                win_prob = 10 ** (rating_diff / 400) / (1 + 10 ** (rating_diff / 400))
                delta = k_factor - k_factor * win_prob
                ratings[winner] += delta
                ratings[loser] -= delta
                games_played += 1
                game_odds.append(
                    (
                        league,
                        games_played,
                        row[0],
                        season,
                        winner,
                        loser,
                        *pregame_ratings,
                        win_prob,
                        delta,
                    )
                )
            season_end_ratings += [
                (league, season, team, rating) for team, rating in ratings.items()
            ]
    return season_end_ratings, game_odds


def standardise(features, reference):
    """Z-score ``features`` using the means and population standard deviations of ``reference``."""
    has_variance = np.ptp(reference, axis=0) > 0
    return (features - reference.mean(axis=0)) / np.where(
        has_variance, reference.std(axis=0), np.inf
    )


def predict_logistic_probabilities(x_train, y_train, x_test, c_value=0.01):
    """Fit L2 logistic regression by gradient descent and predict probabilities for ``x_test``."""
    design_matrix = np.column_stack(
        [standardise(x_train, x_train), np.ones(len(x_train))]
    )
    penalty_mask = np.append(np.ones(x_train.shape[1]), 0)
    learning_rate = 1 / (1 + c_value * np.linalg.norm(design_matrix, 2) ** 2 / 4)
    weights = np.zeros(design_matrix.shape[1])
    gradient = np.ones(1)
    while np.abs(gradient).max() > 1e-11:
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - y_train
        gradient = c_value * design_matrix.T @ errors + penalty_mask * weights
        weights -= learning_rate * gradient
    return 1 / (1 + np.exp(-standardise(x_test, x_train) @ weights[:-1] - weights[-1]))


def log_loss(probs, labels, eps=0.001):
    probs = np.clip(probs, eps, 1 - eps)
    return float(-np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs)))


def area_under_curve(probs, labels):
    probs = np.asarray(probs)
    labels = np.asarray(labels)
    pairwise_diffs = probs[labels == 1][:, None] - probs[labels == 0]
    return float(np.mean((np.sign(pairwise_diffs) + 1) / 2))
