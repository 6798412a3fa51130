"""Walk-forward backtesting of the logistic model, predicting each season from earlier ones."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.models.logistic import fit_logistic_models
from courtcast.models.newton import LogisticSettings
from courtcast.models.scoring import score
from courtcast.operators.baselines import with_seed_baseline
from courtcast.operators.games import MATCHUP_COLUMNS
from courtcast.operators.metrics import mean_metric_expr


def walk_forward_backtest(
    features: DataFrame,
    tournament_field: DataFrame,
    test_seasons: Iterable[int],
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Evaluate each test season with a model and feature scaling fitted on all earlier seasons.

    All models are fitted in shared passes over ``features``. A season is omitted if it has no games
    or if the earlier seasons do not contain both labels.
    """
    test_seasons = list(test_seasons)
    models = fit_logistic_models(
        features.filter(f"season < {max(test_seasons)}"),
        [(settings, f"season < {season}") for season in test_seasons],
    )
    scored_dfs = [
        score(model, features.filter(f"season = {season}")).selectExpr(
            "*", f"{model.train_games}L AS train_games"
        )
        for season, model in zip(test_seasons, models)
        if model is not None
    ]
    empty_df = features.limit(0).select(
        *MATCHUP_COLUMNS, *to_aliased_columns(predicted_prob="0D", train_games="0L")
    )
    predictions = with_seed_baseline(
        reduce(DataFrame.unionByName, scored_dfs, empty_df), tournament_field
    )
    return predictions.groupBy("season", "train_games").agg(
        *to_aliased_columns(
            games="count(*)",
            log_loss=mean_metric_expr("log_loss"),
            brier_score=mean_metric_expr("brier_score"),
            seed_log_loss=mean_metric_expr("log_loss", "seed_prob"),
        )
    )
