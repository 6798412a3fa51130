"""Elo ratings, carried across seasons within each league.

Games are processed in order of season, day and id, without deduplication. Leagues are independent,
so Spark distributes them across tasks, and each streams its games through an ``EloState`` that
holds one rating per team. Leagues too large for a single task use ``elo_slices`` instead.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions import double
from courtcast.operators.elo_slices import SLICE_KEYS, converge_ratings
from courtcast.operators.ladder import (
    DEFAULT_ELO_SETTINGS,
    EVENT_ORDER,
    EVENT_VALUES,
    EloSettings,
    EloState,
    iter_seasons,
    game_events,
    compute_season_end_ratings,
    add_initial_rating_events,
)
from courtcast.operators.scans import SCANNED_ROW_WEIGHT, scan_groups
from courtcast.operators.skew import slice_offsets, split_hot_keys

_LEAGUE_KEYS = ["league_id"]


def split_skewed_leagues(games: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split games into leagues that fit in a single task and skewed leagues, if there are any."""
    return split_hot_keys(games, _LEAGUE_KEYS, SCANNED_ROW_WEIGHT)


def elo_ratings(
    games: DataFrame,
    settings: EloSettings = DEFAULT_ELO_SETTINGS,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Compute each team's rating after every season its league played, including inactive teams.

    Pass ``opening`` to resume from earlier output. For each league, it must hold the ratings of a
    single season that precedes all of that league's ``games``.
    """
    return compute_split_elo_ratings(*split_skewed_leagues(games), settings, opening)


def compute_split_elo_ratings(
    non_skewed_games: DataFrame,
    skewed_games: DataFrame | None,
    settings: EloSettings = DEFAULT_ELO_SETTINGS,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Compute ratings like ``elo_ratings`` from the output of ``split_skewed_leagues``."""
    events = game_events(non_skewed_games, *_LEAGUE_KEYS)
    if skewed_games is None:
        if opening is not None:
            events = add_initial_rating_events(events, opening, *_LEAGUE_KEYS)
        return compute_season_end_ratings(events, _LEAGUE_KEYS, settings)
    if opening is not None:
        skewed_leagues = skewed_games.select(*_LEAGUE_KEYS).distinct()
        events = add_initial_rating_events(
            events, opening.join(skewed_leagues, _LEAGUE_KEYS, "anti"), *_LEAGUE_KEYS
        )
        opening = opening.join(skewed_leagues, _LEAGUE_KEYS, "semi")
    converged_ratings = converge_ratings(
        skewed_games, [settings], opening
    ).ratings.drop("trial")
    return compute_season_end_ratings(events, _LEAGUE_KEYS, settings).unionByName(
        converged_ratings
    )


def elo_game_odds(
    games: DataFrame, settings: EloSettings = DEFAULT_ELO_SETTINGS
) -> DataFrame:
    """Return each game's pre-game ratings and the winner's win probability and rating change."""
    non_skewed_games, skewed_games = split_skewed_leagues(games)
    odds = _compute_game_odds(
        game_events(non_skewed_games, *_LEAGUE_KEYS), _LEAGUE_KEYS, settings
    )
    if skewed_games is None:
        return odds
    events = converge_ratings(skewed_games, [settings]).events
    skewed_league_odds = (
        _compute_game_odds(events, SLICE_KEYS, settings)
        .join(slice_offsets(events.filter("is_game"), _LEAGUE_KEYS), SLICE_KEYS)
        .withColumn("game_no", expr("rows_before + game_no"))
    )
    return odds.unionByName(skewed_league_odds.select(*odds.columns))


def _compute_game_odds(
    events: DataFrame, keys: Sequence[str], settings: EloSettings
) -> DataFrame:
    def process_group(group: Iterator[tuple]) -> Iterator[tuple]:
        state = EloState(settings)
        results = (
            result
            for _, games in iter_seasons(state, group)
            for result in state.play(games)
        )
        for game_no, (game, *odds) in enumerate(results, start=1):
            season, _, winner, loser, _, game_id = game
            yield game_no, game_id, season, winner, loser, *odds

    output_schema = {
        "game_no": "BIGINT",
        "game_id": "BIGINT",
        "season": "INT",
        "w_team_id": "BIGINT",
        "l_team_id": "BIGINT",
        "w_rating": "DOUBLE",
        "l_rating": "DOUBLE",
        "expected": "DOUBLE",
    }
    odds = scan_groups(
        events,
        keys,
        EVENT_ORDER,
        [*EVENT_VALUES, "game_id"],
        process_group,
        output_schema,
    )
    return odds.selectExpr(
        "*", f"{double(settings.k_factor)} * (1 - expected) AS rating_change"
    )
