"""Grid search over Elo settings, scored by how well pre-game ratings predict game results."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, product

import numpy as np
from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.functions.probability import TRIAL_CLIP_EPSILON
from courtcast.operators.elo import split_skewed_leagues
from courtcast.operators.elo_slices import SLICE_KEYS, converge_ratings
from courtcast.operators.ladder import (
    EVENT_ORDER,
    EVENT_VALUES,
    EloSettings,
    iter_seasons,
    game_events,
)
from courtcast.operators.many_ladders import GAME_BATCH_SIZE, VectorizedEloState
from courtcast.operators.scans import scan_groups
from courtcast.sources.tables import records_to_dataframe


def compare_elo_settings(
    games: DataFrame,
    k_factors: Sequence[int] = (16, 32, 48),
    home_bonuses: Sequence[int] = (0, 100),
    carry_pcts: Sequence[int] = (50, 75, 100),
) -> DataFrame:
    """Compute log loss and Brier score per combination of settings, over all leagues and seasons.

    The games are shuffled and read once for all combinations, and tasks return only partial sums.
    """
    param_grid = list(product(k_factors, home_bonuses, carry_pcts))
    trials = [EloSettings(k, bonus, pct / 100) for k, bonus, pct in param_grid]
    non_skewed_games, skewed_games = split_skewed_leagues(games)
    partial_sums = [
        _compute_error_sums(
            game_events(non_skewed_games, "league_id"), ["league_id"], trials
        )
    ]
    if skewed_games is not None:
        partial_sums.append(
            _compute_error_sums(
                converge_ratings(skewed_games, trials).events, SLICE_KEYS, trials
            ).drop("slice")
        )
    metrics = (
        reduce(DataFrame.unionByName, partial_sums)
        .groupBy("trial")
        .agg(
            *to_aliased_columns(
                games="sum(games)",
                log_loss="sum(log_loss) / sum(games)",
                brier_score="sum(squared_error) / sum(games)",
            )
        )
    )
    schema = dict.fromkeys(["trial", "k_factor", "home_bonus", "carry_pct"], "INT")
    records = (
        dict(zip(schema, (trial, *params))) for trial, params in enumerate(param_grid)
    )
    combinations = records_to_dataframe(games.sparkSession, records, schema)
    return (
        combinations.join(metrics, "trial", "left").drop("trial").fillna({"games": 0})
    )


def _compute_error_sums(
    events: DataFrame, keys: Sequence[str], trials: Sequence[EloSettings]
) -> DataFrame:
    def process_group(group: Iterator[tuple]) -> Iterator[tuple]:
        state = VectorizedEloState(trials)
        num_games = 0
        log_losses = np.zeros(len(trials))
        squared_errors = np.zeros(len(trials))
        for _, season_games in iter_seasons(state, group):
            for batch in batched(season_games, GAME_BATCH_SIZE):
                win_probs = state.play(batch).clip(
                    TRIAL_CLIP_EPSILON, 1 - TRIAL_CLIP_EPSILON
                )
                num_games += len(batch)
                log_losses -= np.log(win_probs).sum(axis=0)
                squared_errors += np.square(1 - win_probs).sum(axis=0)
        for trial, error_sums in enumerate(zip(log_losses, squared_errors)):
            yield trial, num_games, *error_sums

    output_schema = {
        "trial": "INT",
        "games": "BIGINT",
        "log_loss": "DOUBLE",
        "squared_error": "DOUBLE",
    }
    return scan_groups(
        events, keys, EVENT_ORDER, EVENT_VALUES, process_group, output_schema
    )
