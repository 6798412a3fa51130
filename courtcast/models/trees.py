"""Random forests and gradient-boosted trees. MLlib fits and scores all except deep forests."""

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from courtcast.models import (
    LABEL,
    RANDOM_SEED,
    SingleClassLabelsError,
    get_training_partition_count,
)
from courtcast.models.deep_forest import DeepForest, fit_deep_forest
from courtcast.models.signature import (
    Signature,
    align,
    feature_array_expr,
    infer_signature,
)
from courtcast.models.splits import Splitter
from courtcast.operators.skew import hash_sample
from courtcast.session import checkpointed

# Maximum depth at which node IDs fit in 32 bits, and maximum depth of forests trained by MLlib.
MAX_DEPTH = 30
MAX_SHALLOW_DEPTH = 8

# In a boosted tree, each row contributes p(1 - p) to the child weight, which is at most 0.25.
ROWS_PER_CHILD_WEIGHT = 4

# MLlib updates the log odds by 8 * step size * a leaf's mean residual. A Newton step at p = 0.5
# updates them by 4 * learning rate * that residual.
STEP_SIZE_PER_RATE = 0.5

# Maximum number of games used to train tree models, which also bounds the size of a forest.
MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``depth=None`` is limited only by ``MAX_DEPTH``. ``split_inputs`` is the feature subset
    strategy, such as ``"sqrt"`` or a fraction of the features.
    """

    family: ClassVar[str] = "random_forest"

    trees: int = 200
    depth: int | None = 8
    min_leaf_rows: int = 5
    split_inputs: str | float = "sqrt"
    seed: int = RANDOM_SEED

    @property
    def levels(self) -> int:
        return MAX_DEPTH if self.depth is None else self.depth

    def splitter(self, num_features: int) -> Splitter:
        """Build a deep forest ``Splitter``, supporting MLlib's ``featureSubsetStrategy`` values."""
        subset_sizes = {
            "auto": math.sqrt(num_features) if self.trees > 1 else num_features,
            "sqrt": math.sqrt(num_features),
            "log2": max(1, math.log2(num_features)),
            "onethird": num_features / 3,
            "all": num_features,
        }
        strategy = str(self.split_inputs).lower()
        if strategy.isdigit():
            num_candidates = min(int(strategy), num_features)
        else:
            num_candidates = math.ceil(
                subset_sizes.get(strategy) or float(strategy) * num_features
            )
        if self.levels > MAX_DEPTH or min(self.trees, self.min_leaf_rows) < 1:
            raise ValueError(
                f"needs a tree, a row per leaf and at most {MAX_DEPTH} levels: {self}"
            )
        if not 0 < num_candidates <= num_features:
            raise ValueError(
                f"a split must try from 1 to {num_features} inputs: {self}"
            )
        return Splitter(
            num_features, num_candidates, self.levels, self.min_leaf_rows, self.seed
        )

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.levels,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(self.split_inputs),
            seed=self.seed,
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for boosting with log loss. MLlib samples ``column_share`` at every split."""

    family: ClassVar[str] = "boosted_trees"

    rounds: int = 100
    depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    min_child_weight: int = 1
    seed: int = RANDOM_SEED

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=STEP_SIZE_PER_RATE * self.rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            minInstancesPerNode=max(1, ROWS_PER_CHILD_WEIGHT * self.min_child_weight),
            seed=self.seed,
        )


ENSEMBLE_CLASSES = {
    ForestSettings.family: RandomForestClassificationModel,
    BoostingSettings.family: GBTClassificationModel,
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib ensemble and its input signature."""

    family: str
    signature: Signature
    ensemble: RandomForestClassificationModel | GBTClassificationModel

    def with_chance(self, aligned_df: DataFrame) -> DataFrame:
        """Add the win probability ``chance`` to signature-aligned rows."""
        scored_df = self.ensemble.transform(
            aligned_df.withColumn("features", _build_feature_vector(self.signature))
        )
        return scored_df.withColumn("chance", vector_to_array(col("probability"))[1])

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease across the ensemble."""
        return dict(
            zip(self.signature, self.ensemble.featureImportances.toArray().tolist())
        )


class TreeTrainer:
    """Prepares training data once and reuses it across tree model fits.

    At most ``max_training_rows`` rows are hash-sampled by ``game_id`` from all leagues and seasons.
    MLlib samples rows by position, so the data is partitioned and sorted by ``game_id``, then
    checkpointed. A given seed thus produces the same trees regardless of input order or task retries.
    """

    def __init__(self, rows: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS):
        rows = hash_sample(rows, max_training_rows, ["game_id"])
        num_games, num_wins = rows.selectExpr(
            "count(*)", f"count_if({LABEL} = 1)"
        ).first()
        if not 0 < num_wins < num_games:
            raise SingleClassLabelsError
        self.signature = infer_signature(rows)
        self._examples = checkpointed(
            align(rows, self.signature, ["game_id", LABEL])
            .repartition(get_training_partition_count(num_games), "game_id")
            .sortWithinPartitions("game_id")
            .select(
                _build_feature_vector(self.signature).alias("features"),
                expr(f"double({LABEL}) AS label"),
            )
        )

    def fit(
        self, settings: ForestSettings | BoostingSettings
    ) -> TreeModel | DeepForest:
        if isinstance(settings, ForestSettings) and settings.levels > MAX_SHALLOW_DEPTH:
            row_id = monotonically_increasing_id()
            features = vector_to_array(col("features"))
            train_df = self._examples.select(
                row_id.alias("id"), features.alias("inputs"), "label"
            )
            splitter = settings.splitter(len(self.signature))
            return fit_deep_forest(train_df, self.signature, settings.trees, splitter)
        return TreeModel(
            settings.family, self.signature, settings.estimator().fit(self._examples)
        )


def _build_feature_vector(signature: Signature) -> Column:
    return array_to_vector(expr(feature_array_expr(signature)))
