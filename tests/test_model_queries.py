"""End-to-end tests of the model queries against SQL features and a NumPy reference model."""

from functools import partial

import numpy as np
import pytest

from courtcast.models.newton import LogisticSettings
from courtcast.models.scoring import score
from courtcast.models.trees import BoostingSettings, ForestSettings
from courtcast.operators.features import (
    input_columns,
    scoring_features,
    team_season_features,
)
from courtcast.queries import load_reference_sql, models, ratings
from tests.brute_force import log_loss, predict_logistic_probabilities
from tests.compare import connect, run_queries

GAME_COLUMNS = ["game_id", "league_id", "season", "team_a", "team_b", "team1_won"]
SMALL_GRID = [BoostingSettings(3, 2), ForestSettings(5, 3), LogisticSettings()]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    queries = [
        models.publish_job,
        models.serving_job,
        models.stage_one_job,
        models.league_models,
        models.walk_forward_backtest,
        ratings.elo_tuning,
        models.champion_brackets,
        models.evaluation_job,
        models.prediction_job,
        models.logistic_trials,
        models.logistic_model,
        models.holdout_predictions,
    ]
    small_tree_queries = {
        "boosted_model": partial(models.boosted_model, settings=SMALL_GRID[0]),
        "forest_model": partial(models.forest_model, settings=SMALL_GRID[1]),
        "feature_importance": partial(models.feature_importance, grid=SMALL_GRID[:2]),
        "training_job": partial(models.training_job, grid=SMALL_GRID),
    }
    queries_by_name = {query.__name__: query for query in queries}
    futures = run_queries(spark, data_dir, queries_by_name | small_tree_queries)
    return lambda query: spark.createDataFrame(futures[query.__name__].result())


@pytest.fixture(scope="module")
def expected(data_dir):
    """Return a reference SQL runner that adds an unclipped logistic ``chance`` to feature rows."""
    connection = connect(data_dir)
    train_pdf = (
        connection.sql(load_reference_sql("training_features"))
        .filter("season <= 2022")
        .df()
    )
    feature_columns = input_columns(train_pdf)

    def run_reference_query(name):
        result_pdf = connection.sql(load_reference_sql(name)).df()
        if input_columns(result_pdf):
            result_pdf["chance"] = predict_logistic_probabilities(
                train_pdf[feature_columns].to_numpy(float),
                train_pdf.team1_won.to_numpy(),
                result_pdf[feature_columns].to_numpy(float),
            )
        return result_pdf

    return run_reference_query


def rows_with_clipped_probability(scored_pdf, columns, margin):
    clipped_pdf = scored_pdf[columns].assign(
        chance=scored_pdf.chance.clip(margin, 1 - margin)
    )
    return list(clipped_pdf.itertuples(index=False, name=None))


def test_serving_and_publish_outputs_match_prediction_job(result_of, data_dir):
    predictions = result_of(models.prediction_job).toPandas().set_index("pair_id").pred
    listing_pdf = result_of(models.serving_job).where("route = 'listing'").toPandas()
    assert len(listing_pdf) and np.allclose(
        listing_pdf.pred, predictions[listing_pdf.item_id]
    )
    outputs = {
        row.output_name: row[1:] for row in result_of(models.publish_job).collect()
    }
    row_count = len(predictions)
    mean = pytest.approx(predictions.mean())
    assert len(outputs) == 15 and outputs["predictions"] == (
        "table",
        row_count,
        10,
        mean,
    )
    assert outputs["submission_stage2_2026.csv"] == ("file", row_count, 2, mean)
    games = connect(data_dir).sql("SELECT game_id FROM season_games").fetchall()
    assert outputs["season_games"] == ("table", len(games), 11, None)
