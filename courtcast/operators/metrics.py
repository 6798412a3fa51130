"""Evaluation metrics for predicted win probabilities.

``scored`` is any table with the label ``team1_won`` and a ``predicted_prob`` that is clipped away
from 0 and 1. ``keys`` are the grouping columns; if empty, the result is a single overall row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtcast.functions import double, to_aliased_columns
from courtcast.functions.probability import (
    clip_probability,
    is_hit,
    log_loss,
    squared_error,
)
from courtcast.operators import PAIR
from courtcast.operators.games import MATCHUP_COLUMNS, canonical_matchups
from courtcast.operators.skew import broadcast_if_small, prevent_broadcast_if_large
from courtcast.sources.tables import records_to_dataframe

# Metrics averaged over games, mapped to the functions that build their per-game expressions.
PER_GAME_METRICS = {
    "log_loss": log_loss,
    "accuracy": is_hit,
    "brier_score": squared_error,
}

# Probabilities are sorted within this many equal-width buckets to avoid a single-task global sort.
NUM_SCORE_BUCKETS = 2**14

# Values within this tolerance of a bin edge are treated as on the edge.
EDGE_TOLERANCE = 1e-9


def scored_games(
    tourney_games: DataFrame, forecasts: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Join games to their published predictions. Each rematch counts as a separate game."""
    predictions = forecasts.filter("pred IS NOT NULL").selectExpr(
        *PAIR, f"{clip_probability('pred')} AS predicted_prob"
    )
    games = prevent_broadcast_if_large(canonical_matchups(tourney_games))
    return games.join(predictions, PAIR, "left" if keep_unscored else "inner").select(
        *MATCHUP_COLUMNS, "predicted_prob"
    )


def mean_metric_expr(metric: str, p: str = "predicted_prob") -> str:
    """Build the SQL that averages one of ``PER_GAME_METRICS`` over games with a prediction."""
    return f"avg({PER_GAME_METRICS[metric](p, 'team1_won')})"


def forecast_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute log loss, accuracy and Brier score, with counts of scored and unscored games."""
    return scored.groupBy(*keys).agg(
        *to_aliased_columns(
            games="count(predicted_prob)",
            unscored_games="count_if(predicted_prob IS NULL)",
            **{metric: mean_metric_expr(metric) for metric in PER_GAME_METRICS},
        )
    )


def combine_forecast_metrics(
    partial_metrics: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge ``forecast_metrics`` rows for disjoint sets of games, weighting by game count."""
    return partial_metrics.groupBy(*keys).agg(
        *to_aliased_columns(
            games="sum(games)",
            unscored_games="sum(unscored_games)",
            **{
                metric: f"try_divide(sum({metric} * games), sum(games))"
                for metric in PER_GAME_METRICS
            },
        )
    )


def metrics_with_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ``PER_GAME_METRICS`` and the exact ROC AUC in one pass.

    AUC is the fraction of (positive, negative) pairs that the predictions rank correctly, with ties
    counting half. Games are counted per distinct probability. Cumulative sums then count concordant
    pairs within each score bucket and, from the bucket totals, across buckets.
    """
    scores = scored.groupBy(*keys, *to_aliased_columns(p="predicted_prob")).agg(
        *to_aliased_columns(
            positives="count_if(team1_won = 1)", negatives="count_if(team1_won = 0)"
        )
    )
    cumulative_negatives = _cumulative_negatives_expr([*keys, "band"], "p")
    scores = scores.selectExpr(
        "*", f"floor(p * {NUM_SCORE_BUCKETS}) AS band"
    ).selectExpr(
        "*", f"positives * ({cumulative_negatives} - negatives / 2) AS in_order"
    )
    totals = {
        metric: f"sum(positives * {metric_fn('p', '1')} + negatives * {metric_fn('p', '0')})"
        for metric, metric_fn in PER_GAME_METRICS.items()
    }
    sums = {
        column: f"sum({column})" for column in ("positives", "negatives", "in_order")
    }
    buckets = scores.groupBy(*keys, "band").agg(*to_aliased_columns(**sums, **totals))
    means = {
        metric: f"sum({metric}) / sum(positives + negatives)"
        for metric in PER_GAME_METRICS
    }
    return _auc_from_buckets(buckets, keys, **means)


def roc_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, which is null unless both classes are present."""
    return metrics_with_auc(scored, keys).select(
        *keys, "positives", "negatives", "auc_roc"
    )


def estimate_roc_auc(scored: DataFrame, max_error: float = 0.005) -> DataFrame:
    """Approximate the overall ROC AUC from bucket counts, guaranteed to be within ``max_error``.

    Games in the same bucket are treated as tied, so only buckets with multiple distinct
    probabilities add error. Falls back to the exact AUC if the error bound exceeds ``max_error``.
    """
    buckets = scored.groupBy(
        *to_aliased_columns(band=f"floor(predicted_prob * {NUM_SCORE_BUCKETS})")
    ).agg(
        *to_aliased_columns(
            positives="count_if(team1_won = 1)",
            negatives="count_if(team1_won = 0)",
            mixed="min(predicted_prob) < max(predicted_prob)",
        )
    )
    buckets = buckets.selectExpr("*", "positives * (negatives / 2) AS in_order")
    estimate = _auc_from_buckets(
        buckets, [], in_doubt="sum(if(mixed, in_order, 0))"
    ).first()
    if (estimate.in_doubt or 0) > max_error * estimate.positives * estimate.negatives:
        return roc_auc(scored)
    schema = {"positives": "BIGINT", "negatives": "BIGINT", "auc_roc": "DOUBLE"}
    return records_to_dataframe(scored.sparkSession, [estimate.asDict()], schema)


def calibration_curve(
    scored: DataFrame, keys: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean prediction and observed win rate per non-empty, equal-width bin of [0, 1].

    A probability on an edge belongs to the lower bin.
    """
    bin_no = f"int(greatest(ceil((predicted_prob - {double(EDGE_TOLERANCE)}) * {bins}) - 1, 0))"
    return scored.groupBy(*keys, *to_aliased_columns(bin_no=bin_no)).agg(
        *to_aliased_columns(
            games="count(*)",
            mean_pred="avg(predicted_prob)",
            positive_share="avg(team1_won)",
        )
    )


def prediction_histogram(
    forecasts: DataFrame,
    keys: Sequence[str] = ("season",),
    bins: int = 30,
    column: str = "pred",
) -> DataFrame:
    """Count published predictions in equal-width bins between each group's minimum and maximum.

    Requires at least one key. Empty bins are included. A value on an edge belongs to the upper bin,
    except the maximum, which stays in the last. If all values are equal, the range is value +/- 0.5.
    """
    keys = list(keys)
    values = forecasts.filter(f"{column} IS NOT NULL").select(
        *keys, *to_aliased_columns(p=clip_probability(column))
    )
    padding = "if(min(p) = max(p), 0.5D, 0D)"
    bin_ranges = broadcast_if_small(
        values.groupBy(*keys).agg(
            *to_aliased_columns(
                low=f"min(p) - {padding}",
                width=f"(max(p) - min(p) + 2 * {padding}) / {bins}",
            )
        )
    )
    bin_no = (
        f"int(least(floor((p - low + {double(EDGE_TOLERANCE)}) / width), {bins - 1}))"
    )
    counts = (
        values.join(bin_ranges, keys)
        .groupBy(*keys, "low", "width", *to_aliased_columns(bin_no=bin_no))
        .count()
    )
    return (
        counts.groupBy(*keys, "low", "width")
        .agg(
            *to_aliased_columns(
                counts="map_from_entries(collect_list((bin_no, count)))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            "low + bin_no * width AS lower_edge",
            "low + (bin_no + 1) * width AS upper_edge",
            "coalesce(try_element_at(counts, bin_no), 0) AS pred_count",
        )
    )


def _cumulative_negatives_expr(keys: Sequence[str], order_by: str) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"double(sum(negatives) OVER ({partition} ORDER BY {order_by}))"


def _auc_from_buckets(
    buckets: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute AUC from the concordant pairs within buckets (``in_order``) and across buckets."""
    cross_bucket_pairs = (
        f"positives * ({_cumulative_negatives_expr(keys, 'band')} - negatives)"
    )
    return (
        buckets.selectExpr("*", f"{cross_bucket_pairs} AS across")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                positives="coalesce(sum(positives), 0)",
                negatives="coalesce(sum(negatives), 0)",
                auc_roc="try_divide(sum(in_order + across), double(sum(positives)) * sum(negatives))",
                **extra_aggs,
            )
        )
    )
