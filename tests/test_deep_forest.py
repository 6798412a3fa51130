import numpy as np
import pytest

from courtcast.models import deep_forest
from courtcast.models.scoring import score
from courtcast.models.splits import BINS, LEAF, Splitter, find_leaf_indices
from courtcast.models.trees import ForestSettings, TreeModel, TreeTrainer

SETTINGS = ForestSettings(30, None, 10)


@pytest.fixture(scope="module")
def games(spark):
    """Generate games whose label depends on two of six features, plus noise."""
    feature_exprs = (
        f"pmod(xxhash64(id, {i}), 1000) / 1000 AS diff_{i}" for i in range(6)
    )
    win_prob_expr = "0.1 + 0.6 * diff_0 + 0.2 * diff_1"
    label_expr = f"int(pmod(xxhash64(id), 1000) / 1000 < {win_prob_expr}) AS team1_won"
    return (
        spark.range(3_000)
        .selectExpr("id", "id AS game_id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


@pytest.fixture(scope="module")
def trainer(games):
    return TreeTrainer(games.where("id < 2500"))


@pytest.fixture(scope="module")
def forest(trainer):
    return trainer.fit(SETTINGS)


def test_job_count_does_not_grow_with_depth(spark, trainer):
    sc, job_counts = spark.sparkContext, []
    for depth in (9, None):
        sc.setLocalProperty("spark.jobGroup.id", f"forest of depth {depth}")
        trainer.fit(ForestSettings(3, depth, 1))
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"forest of depth {depth}"))
        )
    assert job_counts[0] == job_counts[1] > 0


def test_branch_size_limit_does_not_change_trees(
    trainer, forest, monkeypatch, configure
):
    monkeypatch.setattr(deep_forest, "MAX_BRANCH_GAMES", 1_700)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    trees = trainer.fit(SETTINGS).trees
    assert [tree.tolist() for tree in trees] == [tree.tolist() for tree in forest.trees]


def test_deep_forest_matches_mllib(games, trainer, forest):
    mllib_forest = TreeModel(
        forest.family, forest.signature, SETTINGS.estimator().fit(trainer._examples)
    )
    holdout_df = games.where("id >= 2500")
    actual, expected = (
        score(model, holdout_df, [], "p").toPandas().p
        for model in (forest, mllib_forest)
    )
    assert np.abs(actual - expected).mean() < 0.06
    assert forest.importances() == pytest.approx(mllib_forest.importances(), abs=0.04)


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(3, 1), (30, 7)])
def test_each_split_has_max_gain_within_constraints(depth, min_leaf_rows):
    def weighted_gini(rows):
        return 2 * len(rows) * rows[:, -2].var()

    splitter = Splitter(5, 2, depth, min_leaf_rows, seed=1)
    labelled_rows = np.random.default_rng(0).integers(
        [BINS] * 5 + [2], size=(300, 6), dtype=np.uint8
    )
    bootstrap_sample = splitter.draw(0, np.arange(300), labelled_rows)
    tree = np.sort(splitter.branch(0, 1, bootstrap_sample), order="no")
    pending_nodes = {1: bootstrap_sample.repeat(bootstrap_sample[:, -1], axis=0)}
    for node_index, (node_id, size, wins, split_feature, threshold, gain) in enumerate(
        tree.tolist()
    ):
        node_rows, gains = pending_nodes.pop(node_id), {}
        for feature in splitter.candidates(0, np.array([node_id]))[0]:
            for bin_index in range(BINS):
                left = node_rows[node_rows[:, feature] <= bin_index]
                right = node_rows[node_rows[:, feature] > bin_index]
                if min(len(left), len(right)) >= min_leaf_rows and node_id < 2**depth:
                    gains[feature, bin_index] = (
                        weighted_gini(node_rows)
                        - weighted_gini(left)
                        - weighted_gini(right)
                    )
        assert (size, wins) == (len(node_rows), node_rows[:, -2].sum())
        assert gain == pytest.approx(max(gains.values(), default=0), abs=1e-5)
        if split_feature == LEAF:
            assert gain == 0 and set(find_leaf_indices(tree, node_rows)) == {node_index}
        else:
            assert gain == pytest.approx(gains[split_feature, threshold], abs=1e-5)
            is_above = node_rows[:, split_feature] > threshold
            pending_nodes |= {
                2 * node_id: node_rows[~is_above],
                2 * node_id + 1: node_rows[is_above],
            }
    assert not pending_nodes


def test_features_per_split_round_up_and_invalid_settings_raise():
    strategies = ["sqrt", 0.5, 1.0, 1, "log2"]
    feature_counts = [
        ForestSettings(split_inputs=strategy).splitter(78).tried
        for strategy in strategies
    ]
    assert feature_counts == [9, 39, 78, 1, 7]
    for settings in (ForestSettings(depth=31), ForestSettings(split_inputs=1.5)):
        with pytest.raises(ValueError):
            settings.splitter(78)
