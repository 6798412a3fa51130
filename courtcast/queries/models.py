"""Model training, evaluation and scoring. Each query first builds the features it needs."""

import dataclasses
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions import text
from courtcast.functions.probability import TRIAL_CLIP_EPSILON
from courtcast.models import backtest, leagues, trials
from courtcast.models.logistic import fit_logistic
from courtcast.models.newton import LogisticSettings
from courtcast.models.registry import ModelRegistry
from courtcast.models.scoring import Model, score
from courtcast.models.trees import BoostingSettings, ForestSettings, TreeTrainer
from courtcast.operators import PAIR, features
from courtcast.plans import results, serving, write_tables_in_parallel
from courtcast.plans.evaluation import evaluate_best_run, store_holdout_predictions
from courtcast.plans.features import (
    SCORING_FEATURES,
    TEAM_FEATURES,
    TRAINING_FEATURES,
    build_features,
    build_team_features,
)
from courtcast.plans.prediction import (
    PREDICTIONS,
    publish_brackets,
    publish_past_submission,
    publish_predictions,
    refresh_predictions,
)
from courtcast.plans.training import train_models
from courtcast.seasons import CURRENT_STAGE, PAST_STAGE, SEASONS
from courtcast.sources.csv_files import read_csv
from courtcast.sources.manifest import BASE_TABLES
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import ParquetFolder, read_table, records_to_dataframe

LEAGUE_MODELS = "league_models"

_TREE_GRID = (*trials.BOOSTING_GRID, *trials.FOREST_GRID)
_TRIAL_METRICS = ["val_log_loss", "val_accuracy", "val_brier", "train_log_loss"]


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an L2 logistic regression on scaled features, then score the validation set."""
    namespace = _create_feature_namespace(spark, data_dir)
    return _score_validation_set(namespace, fit_logistic(_training_rows(namespace)))


def forest_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save a random forest, then score the validation set."""
    namespace = _create_feature_namespace(spark, data_dir)
    model = TreeTrainer(_training_rows(namespace)).fit(settings)
    return _score_validation_set(namespace, model)


def boosted_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit and save a gradient-boosted tree model, then score the validation set."""
    namespace = _create_feature_namespace(spark, data_dir)
    model = TreeTrainer(_training_rows(namespace)).fit(settings)
    return _score_validation_set(namespace, model)


def logistic_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six regularisation settings for logistic regression on a time-based split."""
    features_df = _create_feature_namespace(spark, data_dir).read(TRAINING_FEATURES)
    records = (
        trial.record() | dataclasses.asdict(trial.settings)
        for trial in trials.run_trials(features_df, trials.LOGISTIC_GRID)
    )
    schema = {"trial_no": "INT", "penalty": "STRING", "c_value": "DOUBLE"}
    return records_to_dataframe(
        spark, records, schema | dict.fromkeys(_TRIAL_METRICS, "DOUBLE")
    )


def feature_importance(
    spark: SparkSession, data_dir: str, grid: Sequence[trials.Settings] = _TREE_GRID
) -> DataFrame:
    """Return the 20 most important features of the best tree trial (out of nine by default)."""
    features_df = _create_feature_namespace(spark, data_dir).read(TRAINING_FEATURES)
    return trials.feature_importance(spark, trials.run_trials(features_df, grid))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the logistic model, then score the holdout set."""
    namespace = _create_feature_namespace(spark, data_dir)
    run_id = _save_model_run(namespace, fit_logistic(_training_rows(namespace)))
    return store_holdout_predictions(
        namespace, ModelRegistry(namespace).load_run(run_id)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each season, training on all earlier tournaments."""
    features_df = _create_feature_namespace(spark, data_dir).read(TRAINING_FEATURES)
    field = read_table(spark, data_dir, "tourney_field")
    past_seasons = range(SEASONS.first_submitted, SEASONS.current)
    return backtest.walk_forward_backtest(features_df, field, past_seasons)


def league_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-league models and compare them with the global model on the holdout set."""
    namespace = _create_feature_namespace(spark, data_dir)
    train_df = _training_rows(namespace)
    league_models_df = namespace.store(
        LEAGUE_MODELS, leagues.fit_league_models(train_df)
    )
    holdout_df = namespace.read(TRAINING_FEATURES).filter(SEASONS.in_holdout)
    return leagues.compare_league_models(
        holdout_df, league_models_df, fit_logistic(train_df)
    )


def training_job(
    spark: SparkSession, data_dir: str, grid: Sequence[trials.Settings] = trials.GRID
) -> DataFrame:
    """Train and save all trials (15 by default), and return their metrics and ranks."""
    return train_models(_create_feature_namespace(spark, data_dir), grid=grid).select(
        "trial_no", "model_type", "run_id", "params", *_TRIAL_METRICS, "place"
    )


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one logistic model, evaluate it on the holdout set and promote it to champion."""
    namespace = _create_feature_namespace(spark, data_dir)
    train_models(namespace, grid=[LogisticSettings()])
    return evaluate_best_run(namespace, ParquetFolder(spark, data_dir))


def prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the champion logistic model's predictions for this season's requested pairs."""
    namespace = _create_champion_namespace(spark, data_dir, CURRENT_STAGE)
    predictions = publish_predictions(namespace, ParquetFolder(spark, data_dir))
    return predictions.select("pair_id", *predictions.drop("pair_id").columns)


def stage_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the champion logistic model's past-season submission and evaluate it on results."""
    namespace = _create_champion_namespace(spark, data_dir, PAST_STAGE)
    return publish_past_submission(namespace, ParquetFolder(spark, data_dir))


def champion_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish this season's brackets using the champion logistic model and return a summary."""
    return publish_brackets(
        _create_champion_namespace(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the champion logistic model's stored predictions as a listing and request responses."""
    source = ParquetFolder(spark, data_dir)
    namespace = _create_champion_namespace(spark, data_dir, CURRENT_STAGE)
    publish_predictions(namespace, source)
    return serving.serve(namespace, source.read("matchup_requests"), source)


def prediction_refresh(
    spark: SparkSession, data_dir: str, into: Namespace | None = None
) -> DataFrame:
    """Return published predictions before and after the feed merge, flagging rescored leagues."""
    namespace = into or Namespace.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    results.store_games(namespace, source.read("season_games"))
    results.refresh_team_features(namespace, source)
    _write_pair_features(namespace, source, CURRENT_STAGE)
    _promote_logistic(namespace)
    previous_df = publish_predictions(namespace, source).selectExpr(
        "pair_id", "pred AS earlier_pred"
    )
    results.merge_feed(namespace, source.read("result_feed"))
    refreshed_leagues = refresh_predictions(namespace, source).selectExpr(
        "*", "true AS refreshed"
    )
    return (
        namespace.read(PREDICTIONS)
        .join(previous_df, "pair_id")
        .join(refreshed_leagues, "league_id", "left")
        .select("pair_id", *PAIR, "earlier_pred", "pred", "refreshed")
        .fillna({"refreshed": False})
    )


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables and the submission twice, then summarise them from a new session."""
    namespace = Namespace.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    write_tables_in_parallel(
        namespace, {name: partial(source.read, name) for name in BASE_TABLES}
    )
    build_features(namespace)
    train_models(namespace, grid=[LogisticSettings()])
    evaluate_best_run(namespace)
    publish_predictions(namespace)
    database = f"courtcast_{uuid.uuid4().hex}"
    for _ in range(2):
        path = serving.publish(namespace, database, namespace.path("exports"))

    new_session = spark.newSession()
    summaries = [
        _summarize_output(name, "table", new_session.table(f"{database}.{name}"))
        for name in serving.PUBLISHED_TABLES
    ]
    summaries.append(
        _summarize_output(path.rpartition("/")[2], "file", read_csv(new_session, path))
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_output(name: str, kind: str, df: DataFrame) -> DataFrame:
    prob_col = next(
        (c for c in df.columns if c.lower() in ("pred", "predicted_prob")), "NULL"
    )
    return df.selectExpr(
        f"{text(name)} AS output_name",
        f"{text(kind)} AS kind",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"avg(double({prob_col})) AS mean_pred",
    )


def _create_feature_namespace(
    spark: SparkSession, data_dir: str, stage: int | None = None
) -> Namespace:
    """Create a namespace with training features and, optionally, scoring features for ``stage``."""
    namespace = Namespace.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    namespace.replace(TEAM_FEATURES, build_team_features(source))
    _write_pair_features(namespace, source, stage)
    return namespace


def _write_pair_features(
    namespace: Namespace, source: ParquetFolder, stage: int | None
) -> None:
    team_features = namespace.read(TEAM_FEATURES)
    games = source.read("tourney_games")
    table_builders = {
        TRAINING_FEATURES: lambda: features.training_features(games, team_features)
    }
    if stage is not None:
        pairs = source.read("pair_list").filter(f"stage = {stage}")
        table_builders[SCORING_FEATURES] = lambda: features.scoring_features(
            pairs, team_features
        )
    write_tables_in_parallel(namespace, table_builders)


def _create_champion_namespace(
    spark: SparkSession, data_dir: str, stage: int | None = None
) -> Namespace:
    namespace = _create_feature_namespace(spark, data_dir, stage)
    _promote_logistic(namespace)
    return namespace


def _promote_logistic(namespace: Namespace) -> None:
    model = fit_logistic(_training_rows(namespace))
    ModelRegistry(namespace).promote(
        _save_model_run(namespace, model), model.family, metrics={}
    )


def _training_rows(namespace: Namespace) -> DataFrame:
    return namespace.read(TRAINING_FEATURES).filter(SEASONS.in_training)


def _save_model_run(namespace: Namespace, model: Model) -> str:
    registry = ModelRegistry(namespace)
    (run_id,) = registry.new_run_ids(1)
    registry.save_run(run_id, model)
    return run_id


def _score_validation_set(namespace: Namespace, model: Model) -> DataFrame:
    _save_model_run(namespace, model)
    validation_df = namespace.read(TRAINING_FEATURES).filter(SEASONS.in_validation)
    return score(model, validation_df, margin=TRIAL_CLIP_EPSILON)
