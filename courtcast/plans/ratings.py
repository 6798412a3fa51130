"""Incrementally update stored Elo ratings from results that may arrive out of order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions import to_aliased_columns
from courtcast.operators import LEAGUE_SEASON
from courtcast.operators.elo import elo_ratings
from courtcast.operators.games import explode_by_team
from courtcast.operators.ladder import (
    DEFAULT_ELO_SETTINGS,
    ELO_INPUT_COLUMNS,
    EloSettings,
)
from courtcast.operators.skew import broadcast_if_small
from courtcast.sources.namespace import BY_SEASON, Namespace

RATED_GAMES = "rated_games"
SEASON_RATINGS = "season_ratings"
CURRENT_RATINGS = "current_ratings"


def rate_new_games(
    namespace: Namespace,
    games: DataFrame,
    batch_id: int,
    settings: EloSettings = DEFAULT_ELO_SETTINGS,
) -> None:
    """Ingest a batch of games and update the end-of-season ratings.

    A late-arriving game affects all later ratings, so each league is replayed from the season of
    its earliest new game, starting from the previous season's stored ratings. Earlier seasons and
    leagues without new games are not recomputed or rewritten.

    ``batch_id`` must increase with each batch. The call is idempotent: rerunning a batch completes
    an interrupted run and is otherwise a no-op.
    """
    last_commit = namespace.last_commit(RATED_GAMES)
    if last_commit is None or last_commit.batch_id < batch_id:
        if last_commit is not None and not namespace.has_batch(
            SEASON_RATINGS, last_commit.batch_id
        ):
            raise RuntimeError(
                f"batch {last_commit.batch_id} was stopped; run it again first"
            )
        namespace.append(
            RATED_GAMES, games.select(*ELO_INPUT_COLUMNS), batch_id, BY_SEASON
        )
    if namespace.has_batch(SEASON_RATINGS, batch_id):
        return
    if namespace.exists(SEASON_RATINGS):
        replay_games, initial_ratings = _get_replay_inputs(namespace, games)
    else:
        replay_games = namespace.read(RATED_GAMES)
        initial_ratings = None
    ratings = elo_ratings(replay_games, settings, initial_ratings)
    namespace.merge(SEASON_RATINGS, ratings, LEAGUE_SEASON, None, batch_id, BY_SEASON)


def update_current_ratings(
    namespace: Namespace, games: DataFrame, batch_id: int
) -> None:
    """Upsert each team's latest rating and game count. Call this after ``rate_new_games``."""
    if namespace.has_batch(CURRENT_RATINGS, batch_id):
        return
    team_keys = ["league_id", "team_id"]
    leagues = broadcast_if_small(games.select("league_id").distinct())
    game_counts = explode_by_team(games).selectExpr(*team_keys, "1L AS games_rated")
    if namespace.exists(CURRENT_RATINGS):
        existing_ratings = namespace.read_near(CURRENT_RATINGS, leagues).join(
            leagues, "league_id", "semi"
        )
        game_counts = game_counts.unionByName(
            existing_ratings.select(*game_counts.columns)
        )
    game_totals = game_counts.groupBy(*team_keys).agg(
        *to_aliased_columns(games_rated="sum(games_rated)")
    )
    min_season = _earliest_season(games)
    recent_ratings = namespace.read(SEASON_RATINGS, lambda season: season >= min_season)
    latest_ratings = _filter_latest_season(
        recent_ratings.join(leagues, "league_id", "semi")
    )
    updates = latest_ratings.join(game_totals, team_keys).select(
        *team_keys, "season", "elo_rating", "games_rated"
    )
    namespace.merge(
        CURRENT_RATINGS, updates, team_keys, None, batch_id, namespace.by_league()
    )


def _get_replay_inputs(
    namespace: Namespace, new_games: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the games to replay because of ``new_games``, and the ratings to start from."""
    min_season = _earliest_season(new_games)
    start_seasons = new_games.groupBy(*to_aliased_columns(league="league_id")).agg(
        *to_aliased_columns(since="min(season)")
    )
    start_seasons = broadcast_if_small(start_seasons)
    replay_games = namespace.read(RATED_GAMES, lambda season: season >= min_season)
    replay_games = replay_games.join(
        start_seasons, expr("league_id = league AND season >= since"), "semi"
    )
    is_before_start = expr("league_id = league AND season < since")
    ratings = namespace.read(SEASON_RATINGS, lambda season: season >= min_season - 1)
    if not start_seasons.join(
        ratings.select(*LEAGUE_SEASON).distinct(), is_before_start, "anti"
    ).isEmpty():
        ratings = namespace.read(
            SEASON_RATINGS
        )  # Full scan: a league is new or skipped a season.
    return replay_games, _filter_latest_season(
        ratings.join(start_seasons, is_before_start, "semi")
    )


def _earliest_season(games: DataFrame) -> float:
    (season,) = games.selectExpr("min(season)").first()
    return math.inf if season is None else season


def _filter_latest_season(ratings: DataFrame) -> DataFrame:
    latest_seasons = ratings.groupBy("league_id").agg(
        *to_aliased_columns(season="max(season)")
    )
    return ratings.join(latest_seasons, LEAGUE_SEASON, "semi")
