"""Tests that logistic trials can share passes over the data without changing their results."""

import dataclasses

import pytest

from courtcast.models import logistic, scoring
from tests.compare import assert_same_frame


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300, numPartitions=2).selectExpr(
        "id AS game_id",
        "int(2021 + id % 3) AS season",
        "int(id % 7 + id % 5 > 5) AS team1_won",
        "id % 7 AS diff_wins",
        "id % 11 / 10 AS a_win_pct",
    )


def test_batch_size_does_not_affect_fitted_weights(rows, monkeypatch):
    baseline_model = logistic.fit_logistic(rows)
    monkeypatch.setattr(logistic, "ROWS_AT_A_TIME", 7)
    assert logistic.fit_logistic(rows).weights == pytest.approx(
        baseline_model.weights, abs=1e-12
    )


def test_multi_model_scoring_matches_single_model_scoring(rows):
    base_model = logistic.LogisticModel(
        {"diff_wins": "bigint"}, [3.0], [2.0], [0.5], 0.1, 300
    )
    models = {"p": base_model, "q": dataclasses.replace(base_model, weights=[-9.0])}
    multi_model_df = scoring.score_models(models, rows, ["game_id"])
    for name, model in models.items():
        single_model_df = scoring.score(model, rows, ["game_id"], name)
        assert_same_frame(multi_model_df.select("game_id", name), single_model_df)
    mismatched_model = dataclasses.replace(
        base_model, signature={"a_win_pct": "double"}
    )
    with pytest.raises(ValueError, match="same signature"):
        scoring.score_models(
            {"p": base_model, "q": mismatched_model}, rows, ["game_id"]
        )
