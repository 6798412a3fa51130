"""Elo ratings by fixed-point iteration, for leagues that are too large for a single task.

A season's games are range-partitioned into slices that are processed in parallel, each from an
estimate of its teams' starting ratings. The estimates are corrected using the ending ratings of
earlier slices, until each team starts every slice with its ending rating from the previous one.
This matches the sequential result to within ``TOLERANCE``. At least one more slice converges per
iteration, which guarantees termination. When teams play a few dozen games a season, errors decay
fast enough that about a dozen iterations suffice, regardless of the number of slices. Multiple
settings, indexed by ``trial``, share the same slices and iterations.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from courtcast.functions import double, to_aliased_columns
from courtcast.operators.games import explode_by_team
from courtcast.operators.ladder import (
    EVENT_ORDER,
    EVENT_VALUES,
    ELO_INPUT_COLUMNS,
    EloSettings,
    iter_seasons,
    game_events,
    add_initial_rating_events,
)
from courtcast.operators.many_ladders import GAME_BATCH_SIZE, VectorizedEloState
from courtcast.operators.scans import SCANNED_ROW_WEIGHT, scan_groups
from courtcast.operators.skew import with_range_slices
from courtcast.session import written

SLICE_KEYS = ["league_id", "slice"]

# Ratings have converged when none differs by more than this across a slice boundary.
TOLERANCE = 1e-10

# A typical game removes DECAY_PER_POINT of a rating's error per unit of K-factor. Corrections
# propagate to later slices, unless a slice retains less than DECAY_THRESHOLD of the error or is
# outside CORRECTION_WINDOW. These values affect only the convergence rate, not the result.
DECAY_PER_POINT = 0.0012
DECAY_THRESHOLD = 0.05
CORRECTION_WINDOW = 64

_TEAM_KEYS = ["league_id", "team_id", "trial"]
_TEAM_SLICE_WINDOW = "PARTITION BY league_id, team_id, trial ORDER BY slice"


@dataclass(frozen=True)
class ConvergedRatings:
    """Season-end ``ratings`` and the ``events`` needed to replay any slice."""

    ratings: DataFrame
    events: DataFrame


def converge_ratings(
    games: DataFrame, trials: Sequence[EloSettings], opening: DataFrame | None = None
) -> ConvergedRatings:
    """Compute ratings season by season for leagues with at least one game.

    Starts from the ``opening`` ratings, if provided.
    """
    sort_cols = ["season", "league_id", "day_num", "game_id"]
    games = with_range_slices(
        games.select(*ELO_INPUT_COLUMNS), sort_cols, SCANNED_ROW_WEIGHT
    )
    if opening is None:
        opening = games.selectExpr(
            "league_id", "w_team_id AS team_id", "0D AS elo_rating"
        ).limit(0)
    current_ratings = _explode_trials(opening, trials).select(*_TEAM_KEYS, "elo_rating")
    mean_term_expr = _trial_value_expr(
        (1 - trial.carry) * trial.initial for trial in trials
    )
    regressed_rating_expr = f"{_trial_value_expr(trial.carry for trial in trials)} * elo_rating + {mean_term_expr}"
    season_end_dfs, slice_rating_dfs = [], []
    for (season,) in sorted(games.select("season").distinct().collect()):
        season_games = games.filter(f"season = {season}")
        leagues = season_games.select("league_id").distinct()
        start = current_ratings.join(leagues, "league_id", "semi").selectExpr(
            *_TEAM_KEYS, f"{regressed_rating_expr} AS start"
        )
        slice_ratings = _fit_slices(season_games, start, trials)
        latest_ratings = slice_ratings.groupBy(*_TEAM_KEYS).agg(
            *to_aliased_columns(leaving="max_by(leaving, slice)")
        )
        end_ratings = written(
            latest_ratings.join(start, _TEAM_KEYS, "full").select(
                *_TEAM_KEYS, *to_aliased_columns(elo_rating="coalesce(leaving, start)")
            )
        )
        current_ratings = written(
            current_ratings.join(leagues, "league_id", "anti").unionByName(end_ratings)
        )
        season_end_dfs.append(end_ratings.selectExpr("*", f"{season} AS season"))
        slice_rating_dfs.append(slice_ratings)
    return ConvergedRatings(
        ratings=reduce(DataFrame.unionByName, season_end_dfs),
        events=add_initial_rating_events(
            game_events(games, *SLICE_KEYS),
            reduce(DataFrame.unionByName, slice_rating_dfs),
            *SLICE_KEYS,
        ),
    )


def _fit_slices(
    games: DataFrame, start: DataFrame, trials: Sequence[EloSettings]
) -> DataFrame:
    """Iterate one season's slices to convergence.

    Returns the starting (``elo_rating``) and ending (``leaving``) rating per team, slice and trial.
    """
    retention_expr = f"pow({_trial_value_expr(max(0, 1 - DECAY_PER_POINT * t.k_factor) for t in trials)}, count)"
    join_keys = [*SLICE_KEYS, "season", "team_id", "trial"]
    team_games = explode_by_team(games, slice=("slice", "slice"))
    estimates = (
        _explode_trials(
            team_games.groupBy(*SLICE_KEYS, "season", "team_id").count(), trials
        )
        .join(start, _TEAM_KEYS, "left")
        .selectExpr(
            *join_keys,
            f"if({retention_expr} < {DECAY_THRESHOLD}, 0, {retention_expr}) AS kept",
            f"coalesce(start, {_trial_value_expr(trial.initial for trial in trials)}) AS elo_rating",
        )
    )
    events = game_events(games, *SLICE_KEYS)
    lookback_window = f"{_TEAM_SLICE_WINDOW} ROWS {CORRECTION_WINDOW} PRECEDING"
    correction_expr = (
        f"aggregate(collect_list(struct(jump, passed_on)) OVER ({lookback_window}), 0D,"
        " (earlier, step) -> step.jump + step.passed_on * earlier)"
    )
    while True:
        end_ratings = play_slices(
            add_initial_rating_events(events, estimates, *SLICE_KEYS), trials
        )
        slice_ratings = written(
            estimates.join(
                end_ratings.withColumnRenamed("elo_rating", "leaving"), join_keys
            ).selectExpr(
                "*",
                f"coalesce(lag(leaving) OVER ({_TEAM_SLICE_WINDOW}) - elo_rating, 0) AS jump",
                f"coalesce(lag(kept) OVER ({_TEAM_SLICE_WINDOW}), 0) AS passed_on",
            )
        )
        if slice_ratings.filter(f"abs(jump) > {double(TOLERANCE)}").isEmpty():
            return slice_ratings
        estimates = slice_ratings.selectExpr(
            *join_keys, "kept", f"elo_rating + {correction_expr} AS elo_rating"
        )


def play_slices(events: DataFrame, trials: Sequence[EloSettings]) -> DataFrame:
    """Run one iteration and return the ending ratings for each slice and trial."""

    def process_group(group: Iterator[tuple]) -> Iterator[tuple]:
        state = VectorizedEloState(trials)
        for season, games in iter_seasons(state, group):
            for batch in batched(games, GAME_BATCH_SIZE):
                state.play(batch)
            yield from ((season, *team_rating) for team_rating in state.standings())

    output_schema = {
        "season": "INT",
        "team_id": "BIGINT",
        "trial": "INT",
        "elo_rating": "DOUBLE",
    }
    return scan_groups(
        events, SLICE_KEYS, EVENT_ORDER, EVENT_VALUES, process_group, output_schema
    )


def _explode_trials(rows: DataFrame, trials: Sequence[EloSettings]) -> DataFrame:
    return rows.selectExpr("*", f"explode(sequence(0, {len(trials) - 1})) AS trial")


def _trial_value_expr(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})[trial]"
