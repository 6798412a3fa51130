"""Streaming jobs that serve stored forecasts and evaluate them against incoming results."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from courtcast.operators import LEAGUE_SEASON, PAIR
from courtcast.operators.games import canonical_matchups
from courtcast.operators.metrics import (
    combine_forecast_metrics,
    forecast_metrics,
    scored_games,
)
from courtcast.operators.predictions import answer_requests, with_ordered_pair
from courtcast.operators.skew import broadcast_if_small, prefilter_by_keys
from courtcast.seasons import SEASONS
from courtcast.session import checkpointed
from courtcast.sources.namespace import Namespace
from courtcast.streaming.runtime import foreach_batch_writer

ANSWERS = "matchup_answers"
RUNNING_METRICS = "running_metrics"


def maintain_answers(
    requests: DataFrame,
    forecasts: DataFrame,
    teams: DataFrame,
    namespace: Namespace,
    season: int = SEASONS.current,
) -> DataStreamWriter:
    """Append one answer per request, deduplicating retries across micro-batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch, or its IDs never reach the dedup state.
        new_requests = checkpointed(batch_df)
        if namespace.has_batch(ANSWERS, batch_id):
            return
        requested_pairs = with_ordered_pair(new_requests, season)
        batch_forecasts = _prefilter_forecasts(requested_pairs, forecasts)
        answers = answer_requests(new_requests, batch_forecasts, teams, season)
        namespace.append(ANSWERS, answers, batch_id, namespace.by_id_run("request_id"))

    return foreach_batch_writer(
        requests.dropDuplicates(["request_id"]), namespace, ANSWERS, process_batch
    )


def maintain_forecast_metrics(
    tourney_games: DataFrame, forecasts: DataFrame, namespace: Namespace
) -> DataStreamWriter:
    """Maintain cumulative ``forecast_metrics`` per season as tournament results arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if namespace.has_batch(RUNNING_METRICS, batch_id):
            return
        batch_forecasts = _prefilter_forecasts(canonical_matchups(batch_df), forecasts)
        metrics = forecast_metrics(
            scored_games(batch_df, batch_forecasts, keep_unscored=True), ["season"]
        )
        if namespace.exists(RUNNING_METRICS):
            partial_metrics = metrics.unionByName(namespace.read(RUNNING_METRICS))
            metrics = combine_forecast_metrics(partial_metrics, ["season"])
        namespace.replace(RUNNING_METRICS, metrics, batch_id)

    return foreach_batch_writer(
        tourney_games, namespace, RUNNING_METRICS, process_batch
    )


def _prefilter_forecasts(pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter forecasts to a batch's pairs. Small batches scan only their leagues and seasons."""
    candidates = prefilter_by_keys(forecasts, pairs, LEAGUE_SEASON)
    return candidates.join(
        broadcast_if_small(pairs.select(*PAIR).distinct()), PAIR, "semi"
    )
