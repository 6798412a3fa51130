"""Scoring and persistence for all model families."""

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.probability import SUBMISSION_CLIP_EPSILON, clip_probability
from courtcast.models.deep_forest import DeepForest, load_trees
from courtcast.models.logistic import LogisticModel
from courtcast.models.signature import align
from courtcast.models.trees import ENSEMBLE_CLASSES, TreeModel
from courtcast.operators.games import MATCHUP_COLUMNS
from courtcast.sources.storage import Storage

Model = LogisticModel | TreeModel | DeepForest

MODEL_FILE = "model.json"
ENSEMBLE_FOLDER = "ensemble"


def score(
    model: Model,
    df: DataFrame,
    passthrough_columns: Sequence[str] = MATCHUP_COLUMNS,
    output_column: str = "predicted_prob",
    margin: float = SUBMISSION_CLIP_EPSILON,
) -> DataFrame:
    """Return ``passthrough_columns`` and the clipped probability that ``team_a`` wins.

    Features are matched to the signature by name, so column order and extra columns are ignored.
    """
    return score_models({output_column: model}, df, passthrough_columns, margin)


def score_models(
    models: Mapping[str, Model],
    df: DataFrame,
    passthrough_columns: Sequence[str] = MATCHUP_COLUMNS,
    margin: float = SUBMISSION_CLIP_EPSILON,
) -> DataFrame:
    """Score models that share a signature in a single pass, with one column per model name."""
    signature, *other_signatures = (model.signature for model in models.values())
    if any(
        list(other.items()) != list(signature.items()) for other in other_signatures
    ):
        raise ValueError("models that are scored together must have the same signature")
    scored_df = align(df, signature, passthrough_columns)
    prob_columns = {name: f"_chance_{i}" for i, name in enumerate(models)}
    for name, model in models.items():
        predictions_df = model.with_chance(scored_df).withColumnRenamed(
            "chance", prob_columns[name]
        )
        scored_df = predictions_df.drop(
            *set(predictions_df.columns) - {*scored_df.columns, prob_columns[name]}
        )
    # The inline generator ensures each probability is computed once. It also blocks predicate
    # pushdown into the model's long expression, which would cause runaway constraint propagation.
    scored_df = scored_df.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({', '.join(prob_columns.values())})))",
    )
    return scored_df.selectExpr(
        *passthrough_columns,
        *(
            f"{clip_probability(column, margin)} AS {name}"
            for name, column in prob_columns.items()
        ),
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model and its signature to a new directory. The metadata file is written last."""
    if isinstance(model, TreeModel):
        model.ensemble.save(f"{path}/{ENSEMBLE_FOLDER}")
        metadata = {"signature": model.signature}
    elif isinstance(model, DeepForest):
        model.save_trees(spark, f"{path}/{ENSEMBLE_FOLDER}")
        metadata = {"signature": model.signature, "edges": model.edges}
    else:
        metadata = dataclasses.asdict(model)
    Storage(spark, path).write_json(
        f"{path}/{MODEL_FILE}", {"family": model.family, **metadata}
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model written to ``path`` by ``save_model``."""
    metadata = Storage(spark, path).read_json(f"{path}/{MODEL_FILE}")
    family = metadata.pop("family")
    if family == LogisticModel.family:
        return LogisticModel(**metadata)
    if "edges" in metadata:
        return DeepForest(
            **metadata, trees=load_trees(spark, f"{path}/{ENSEMBLE_FOLDER}")
        )
    ensemble = ENSEMBLE_CLASSES[family].load(f"{path}/{ENSEMBLE_FOLDER}")
    return TreeModel(family, metadata["signature"], ensemble)
