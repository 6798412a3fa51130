"""The Elo update, the only rating step that must process games sequentially.

Spark supplies *events* in chronological order. An event is either a game or an initial rating.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from courtcast.functions.probability import ELO_SCALE
from courtcast.operators.scans import scan_groups

ELO_INPUT_COLUMNS = [
    "league_id",
    "season",
    "day_num",
    "game_id",
    "w_team_id",
    "l_team_id",
    "w_loc",
]
EVENT_ORDER = ["season", "is_game", "day_num", "game_id"]
EVENT_VALUES = ["season", "is_game", "w_team_id", "l_team_id", "amount"]


@dataclass(frozen=True)
class EloSettings:
    """Elo hyperparameters: the K-factor, home advantage, and the fraction of a rating carried over
    between seasons. The remaining weight goes to the league mean, which is always ``initial``
    because rating updates are zero-sum.
    """

    k_factor: float = 32.0
    home_bonus: float = 100.0
    carry: float = 0.75
    initial: float = 1500.0


DEFAULT_ELO_SETTINGS = EloSettings()


def game_events(games: DataFrame, *keys: str) -> DataFrame:
    """Convert games to events. ``amount`` is 1 for a home win, -1 for an away win, else 0."""
    return games.selectExpr(
        *keys,
        "season",
        "true AS is_game",
        "day_num",
        "game_id",
        "w_team_id",
        "l_team_id",
        "CASE w_loc WHEN 'H' THEN 1D WHEN 'A' THEN -1D ELSE 0D END AS amount",
    )


def add_initial_rating_events(
    events: DataFrame, ratings: DataFrame, *keys: str
) -> DataFrame:
    """Add events that initialize each team's ``elo_rating`` as of the given ``season``.

    These events have no loser, so ``l_team_id`` holds the rating's ``trial``, or 0 if it has none.
    """
    initial_events = ratings.selectExpr(
        *keys,
        "season",
        "false AS is_game",
        "team_id AS w_team_id",
        f"bigint({'trial' if 'trial' in ratings.columns else 0}) AS l_team_id",
        "elo_rating AS amount",
    )
    return events.unionByName(initial_events, allowMissingColumns=True)


def expected_win_probability(winner_rating, loser_rating, advantage):
    """Return the winner's pre-game win probability. Accepts scalars or arrays."""
    return 1 / (1 + 10 ** ((loser_rating - winner_rating - advantage) / ELO_SCALE))


class EloState:
    """The current Elo ratings for one league."""

    def __init__(self, settings: EloSettings):
        self.settings = settings
        self.ratings: dict[int, float] = {}

    def restore(self, initial_events: Iterable[tuple]) -> None:
        self.ratings = {event[2]: event[4] for event in initial_events}

    def shrink(self) -> None:
        """Regress every rating towards the mean. Applied once between seasons."""
        carry = self.settings.carry
        mean = self.settings.initial
        self.ratings = {
            team: carry * r + (1 - carry) * mean for team, r in self.ratings.items()
        }

    def play(
        self, games: Iterable[tuple]
    ) -> Iterator[tuple[tuple, float, float, float]]:
        """Apply each game, yielding it with both pre-game ratings and the winner's probability."""
        ratings = self.ratings
        initial = self.settings.initial
        k_factor = self.settings.k_factor
        home_bonus = self.settings.home_bonus
        for game in games:
            winner, loser, venue = game[2:5]
            winner_rating = ratings.get(winner, initial)
            loser_rating = ratings.get(loser, initial)
            win_prob = expected_win_probability(
                winner_rating, loser_rating, venue * home_bonus
            )
            delta = k_factor * (1 - win_prob)
            ratings[winner], ratings[loser] = (
                winner_rating + delta,
                loser_rating - delta,
            )
            yield game, winner_rating, loser_rating, win_prob


def iter_seasons(
    state, events: Iterable[tuple]
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Yield each season with its games, after restoring or regressing ``state`` for that season."""
    previous_season = None
    for (season, is_game), group in groupby(events, itemgetter(0, 1)):
        if not is_game:
            state.restore(group)
        else:
            if season != previous_season:
                state.shrink()
            yield season, group
        previous_season = season


def compute_season_end_ratings(
    events: DataFrame, keys: Sequence[str], settings: EloSettings
) -> DataFrame:
    """Compute end-of-season Elo ratings independently for each group of events."""

    def rate_group(group: Iterator[tuple]) -> Iterator[tuple]:
        state = EloState(settings)
        for season, games in iter_seasons(state, group):
            deque(state.play(games), maxlen=0)
            for team, rating in state.ratings.items():
                yield season, team, rating

    output_schema = {"season": "INT", "team_id": "BIGINT", "elo_rating": "DOUBLE"}
    return scan_groups(
        events, keys, EVENT_ORDER, EVENT_VALUES, rate_group, output_schema
    )
