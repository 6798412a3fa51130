import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from courtcast.models import SingleClassLabelsError, logistic, newton
from courtcast.models.backtest import walk_forward_backtest
from courtcast.models.logistic import fit_logistic
from courtcast.models.newton import LogisticSettings, NewtonSolver, compute_moments
from courtcast.models.registry import VERSIONS_TABLE, ModelRegistry
from courtcast.models.scoring import score
from courtcast.models.signature import align
from courtcast.models.trees import BoostingSettings, ForestSettings, TreeTrainer
from courtcast.operators.features import input_columns
from courtcast.operators.skew import hash_sample
from courtcast.seasons import SEASONS
from courtcast.sources.tables import read_table
from tests.brute_force import log_loss, predict_logistic_probabilities
from tests.compare import assert_rows, assert_same_frame

SMALL_GRID = [
    BoostingSettings(3, 2, row_share=0.8),
    ForestSettings(8, 3),
    LogisticSettings(),
]


@pytest.fixture(scope="module")
def games(model_rows):
    return model_rows.toPandas().sort_values("game_id")


@pytest.fixture(scope="module")
def training(model_rows):
    return model_rows.where(SEASONS.in_training)


@pytest.fixture(scope="module")
def shared_model(training):
    return fit_logistic(training)


@pytest.fixture(scope="module")
def field(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "tourney_field")


def to_feature_matrix(games_pdf):
    return games_pdf[input_columns(games_pdf)].to_numpy(float)


def reference_probabilities(train_pdf, test_pdf):
    return predict_logistic_probabilities(
        to_feature_matrix(train_pdf),
        train_pdf.team1_won.to_numpy(),
        to_feature_matrix(test_pdf),
    )


def test_align_conforms_schema_to_model_signature(spark):
    df = spark.createDataFrame(
        [
            (1, 2.5, None, "x"),
            (2, 3.5, 7, "y"),
            (3, float("nan"), 1, "z"),
            (4, None, 2, None),
        ],
        "id INT, rank DOUBLE, wins BIGINT, extra STRING",
    )
    signature = {"wins": "double", "absent": "int", "rank": "bigint"}
    aligned_df = align(df, signature, ["id"])
    assert aligned_df.dtypes == [("id", "int"), *signature.items()]
    assert_rows(
        aligned_df, [(1, 0.0, 0, 2), (2, 7.0, 0, 4), (3, 1.0, 0, 0), (4, 2.0, 0, 0)]
    )
    assert_same_frame(align(aligned_df, signature, ["id"]), aligned_df)


def test_logistic_model_matches_gradient_descent_reference(
    model_rows, games, shared_model
):
    scored_pdf = (
        score(shared_model, model_rows, margin=1e-6).orderBy("game_id").toPandas()
    )
    expected = reference_probabilities(games[games.season <= 2022], games)
    np.testing.assert_allclose(scored_pdf.predicted_prob, expected, atol=1e-9)


def test_multi_stage_aggregation_yields_same_weights(
    training, shared_model, monkeypatch
):
    monkeypatch.setattr(logistic, "SUMS_PER_TASK", 3)
    model = fit_logistic(training.repartition(7))
    np.testing.assert_allclose(model.weights, shared_model.weights, atol=1e-9)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_solver_converges_on_separable_data_with_constant_and_duplicate_features(
    penalty,
):
    x = np.array([-300.0, -2, -1, 1, 2, 3, 4])
    features = np.column_stack([x, x, np.full(7, 0.1)])
    labels = (x > 0).astype(float)
    solver = NewtonSolver(
        LogisticSettings(1e4, penalty), compute_moments(features, labels)
    )
    for _ in range(60):
        if not solver.done:
            solver.step(solver.derivatives(features, labels))
    assert solver.done and solver.scales[2] == solver.point[2] == 0
    weights = solver.point[:2]
    gradient = solver.derivatives(features, labels)[1:5]
    penalty_gradient = weights if penalty == "l2" else np.sign(weights)
    np.testing.assert_allclose(-1e4 * gradient, [*penalty_gradient, 0, 0], atol=1e-4)


def test_l1_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(newton, "_SPLIT_TOLERANCE", 0)
    monkeypatch.setattr(newton, "_SPLIT_STEPS", 50)
    features = np.arange(6.0)[:, None]
    labels = np.array([0.0, 0, 1, 0, 1, 1])
    solver = NewtonSolver(
        LogisticSettings(1, "l1", max_iterations=40), compute_moments(features, labels)
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        while not solver.done:
            solver.step(solver.derivatives(features, labels))


def test_trees_train_on_partition_independent_sample_and_score_all_rows(
    model_rows, training
):
    expected_sample_df = training.orderBy(xxhash64("game_id")).limit(300)
    assert_same_frame(
        hash_sample(training.repartition(7), 300, ["game_id"]), expected_sample_df
    )
    settings = ForestSettings(5, 3)
    scored_df = score(
        TreeTrainer(training.repartition(7), 300).fit(settings), model_rows
    )
    assert_same_frame(
        scored_df, score(TreeTrainer(expected_sample_df).fit(settings), model_rows)
    )
    assert scored_df.count() == model_rows.count()


@pytest.mark.parametrize("rows", ["team1_won = 1", "false"])
@pytest.mark.parametrize("fit", [fit_logistic, TreeTrainer])
def test_training_raises_on_fewer_than_two_classes(training, fit, rows):
    with pytest.raises(SingleClassLabelsError):
        fit(training.where(rows))


def test_promotions_keep_earlier_versions(namespace, shared_model, training):
    registry = ModelRegistry(namespace)
    newer_model = fit_logistic(training, LogisticSettings(0.001))
    for model in (shared_model, newer_model):
        (run_id,) = registry.new_run_ids(1)
        registry.save_run(run_id, model)
        registry.promote(run_id, "a model", {"log_loss": 0.5, "auc_roc": None})
    versions_df = namespace.read(VERSIONS_TABLE).select("version", "metrics.log_loss")
    assert_rows(versions_df, [(1, 0.5), (2, 0.5)])
    assert registry.load() == newer_model
    registry.set_alias("champion", 1)
    assert registry.load() == shared_model
    with pytest.raises(LookupError):
        registry.load("challenger")


def test_tree_training_partitions_scale_with_row_count_not_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    for row_count, expected_partitions in [(20_000, 2), (160_000, 4)]:
        df = spark.range(row_count).selectExpr(
            "id game_id", "int(id % 2) team1_won", "id diff_wins"
        )
        assert (
            TreeTrainer(df, row_count)._examples.rdd.getNumPartitions()
            == expected_partitions
        )
