"""Elo updates vectorized across multiple hyperparameter settings."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple
from itertools import pairwise

import numpy as np

from courtcast.operators.ladder import EloSettings, expected_win_probability

GAME_BATCH_SIZE = 10_000


class VectorizedEloState:
    """One league's Elo rating matrix, with a row per team and a column per hyperparameter trial."""

    def __init__(self, trials: Iterable[EloSettings]):
        settings = np.array([astuple(trial) for trial in trials], dtype=float)
        self._stakes, self._home_bonuses, self._carries, self._initials = settings.T
        self.restore([])

    def restore(self, initial_events: Iterable[tuple]) -> None:
        ratings = defaultdict(self._initials.copy)
        for _, _, team, trial, rating in initial_events:
            ratings[team][trial] = rating
        self._row_of = {team: row for row, team in enumerate(ratings)}
        self._ratings = np.reshape(list(ratings.values()), (-1, len(self._initials)))

    def standings(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(team, trial, rating)`` for every team and trial."""
        for team, ratings in zip(self._row_of, self._ratings.tolist()):
            yield from ((team, *trial_rating) for trial_rating in enumerate(ratings))

    def shrink(self) -> None:
        self._ratings = (
            self._carries * self._ratings + (1 - self._carries) * self._initials
        )

    def play(self, games: Sequence[tuple]) -> np.ndarray:
        """Apply the games and return the winners' probabilities, a row per game in arbitrary order.

        A game depends only on the earlier games of its two teams. Games are grouped into dependency
        levels in which no team plays twice, so each level is one vectorized update.
        """
        team_index = self._row_of
        team_levels = {}
        schedule = []
        for _, _, winner, loser, venue in games:
            level = 1 + max(team_levels.get(winner, 0), team_levels.get(loser, 0))
            team_levels[winner] = team_levels[loser] = level
            rows = team_index.setdefault(
                winner, len(team_index)
            ), team_index.setdefault(loser, len(team_index))
            schedule.append((level, *rows, venue))
        levels, winners, losers, venues = np.array(sorted(schedule), dtype=np.int64).T
        new_team_ratings = np.tile(
            self._initials, (len(team_index) - len(self._ratings), 1)
        )
        ratings = self._ratings = np.vstack([self._ratings, new_team_ratings])
        advantages = np.outer(venues, self._home_bonuses)
        win_probs = []
        for start, end in pairwise(np.cumsum(np.bincount(levels)).tolist()):
            winner_rows = winners[start:end]
            loser_rows = losers[start:end]
            winner_ratings = ratings.take(winner_rows, axis=0)
            loser_ratings = ratings.take(loser_rows, axis=0)
            win_probs.append(
                expected_win_probability(
                    winner_ratings, loser_ratings, advantages[start:end]
                )
            )
            deltas = self._stakes * (1 - win_probs[-1])
            ratings[winner_rows], ratings[loser_rows] = (
                winner_ratings + deltas,
                loser_ratings - deltas,
            )
        return np.vstack(win_probs)
