"""Streaming jobs that update team records, recent form, ratings and the ranking consensus."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from courtcast.functions import to_aliased_columns
from courtcast.operators import TEAM_SEASON
from courtcast.operators.form import FORM_WINDOW_SIZE, latest_results, team_results
from courtcast.operators.ladder import DEFAULT_ELO_SETTINGS, EloSettings
from courtcast.operators.rankings import ranking_consensus
from courtcast.operators.records import season_records
from courtcast.plans.ratings import (
    CURRENT_RATINGS,
    rate_new_games,
    update_current_ratings,
)
from courtcast.sources.namespace import BY_SEASON, Namespace
from courtcast.streaming.runtime import foreach_batch_writer, maintain_aggregate

RECORDS = "season_records"
CONSENSUS = "ranking_consensus"
FORM = "team_form"


def maintain_season_records(games: DataFrame, namespace: Namespace) -> DataStreamWriter:
    """Maintain ``season_records`` over all games so far. State is a few sums per team-season."""
    return maintain_aggregate(season_records(games), namespace, RECORDS, TEAM_SEASON)


def maintain_ranking_consensus(
    rankings: DataFrame, namespace: Namespace
) -> DataStreamWriter:
    """Maintain ``ranking_consensus`` over all rankings received so far."""
    return maintain_aggregate(
        ranking_consensus(rankings), namespace, CONSENSUS, TEAM_SEASON
    )


def maintain_form(
    games: DataFrame, namespace: Namespace, span: int = FORM_WINDOW_SIZE
) -> DataStreamWriter:
    """Maintain each team's form over its last ``span`` games, by event time rather than arrival.

    Each team's row stores those games in ``recent``. No other state is needed, because a game
    evicted from the rolling window can never re-enter it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if namespace.has_batch(FORM, batch_id):
            return
        results = team_results(batch_df)
        if namespace.exists(FORM):
            batch_keys = results.select(*TEAM_SEASON).distinct()
            stored_form = namespace.read_near(FORM, batch_df).join(
                batch_keys, TEAM_SEASON, "semi"
            )
            results = results.unionByName(
                stored_form.selectExpr(*TEAM_SEASON, "inline(recent)")
            )
        agg_exprs = {
            "recent_games": "count(*)",
            f"last{span}_win_pct": "avg(won)",
            "last_day": "max(day_num)",
            "recent": "collect_list(struct(day_num, game_id, won))",
        }
        form = (
            latest_results(results, span)
            .groupBy(*TEAM_SEASON)
            .agg(*to_aliased_columns(**agg_exprs))
        )
        namespace.merge(
            FORM, form, TEAM_SEASON, batch_id=batch_id, partition_by=BY_SEASON
        )

    return foreach_batch_writer(games, namespace, FORM, process_batch)


def maintain_elo_ratings(
    games: DataFrame, namespace: Namespace, settings: EloSettings = DEFAULT_ELO_SETTINGS
) -> DataStreamWriter:
    """Maintain each team's current Elo rating, applying late games in event-time order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rate_new_games(namespace, batch_df, batch_id, settings)
        update_current_ratings(namespace, batch_df, batch_id)

    return foreach_batch_writer(games, namespace, CURRENT_RATINGS, process_batch)
