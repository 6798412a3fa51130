"""Evaluation metrics for published forecasts, and reports on past experiments."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import (
    LEAGUE_SEASON,
    baselines,
    experiments,
    metrics,
    predictions,
)
from courtcast.operators.games import canonical_matchups
from courtcast.sources.tables import read_table, read_tables


def seed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tournament game from the two seed numbers alone."""
    games, tourney_field = read_tables(
        spark, data_dir, "tourney_games", "tourney_field"
    )
    return baselines.with_seed_baseline(canonical_matchups(games), tourney_field)


def seed_matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the historical win rate of each seed matchup with the seed baseline."""
    games, tourney_field = read_tables(
        spark, data_dir, "tourney_games", "tourney_field"
    )
    return baselines.seed_matchup_history(games, tourney_field)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, accuracy and Brier score per league and season."""
    return metrics.forecast_metrics(
        _load_scored_games(spark, data_dir), LEAGUE_SEASON
    ).drop("unscored_games")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per season."""
    return metrics.roc_auc(_load_scored_games(spark, data_dir), ["season"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC over all scored games to within 0.005."""
    return metrics.estimate_roc_auc(_load_scored_games(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts with the seed and constant baselines on four metrics per season."""
    tourney_field = read_table(spark, data_dir, "tourney_field")
    return baselines.baseline_comparison(
        _load_scored_games(spark, data_dir), tourney_field, ["season"]
    )


def log_loss_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage improvement in log loss over each baseline, per league."""
    tourney_field = read_table(spark, data_dir, "tourney_field")
    return baselines.log_loss_improvement(
        _load_scored_games(spark, data_dir), tourney_field, ["league_id"]
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates in ten equal-width bins, per season."""
    return metrics.calibration_curve(_load_scored_games(spark, data_dir), ["season"])


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted probabilities in 30 equal-width bins, per season."""
    return metrics.prediction_histogram(read_table(spark, data_dir, "forecasts"))


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and range of predicted probabilities per league and season."""
    return predictions.prediction_stats(read_table(spark, data_dir, "forecasts"))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trials of each experiment by validation log loss."""
    return experiments.trial_leaderboard(read_table(spark, data_dir, "past_trials"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each experiment, overall and among tree models."""
    return experiments.best_trial(read_table(spark, data_dir, "past_trials"))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest holdout evaluation of each experiment as one wide row."""
    return experiments.latest_metrics(read_table(spark, data_dir, "past_evaluations"))


def _load_scored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_games(
        *read_tables(spark, data_dir, "tourney_games", "forecasts")
    )
