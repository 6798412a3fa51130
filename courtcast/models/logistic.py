"""Logistic regression on standardised features, fitted in a few passes over the data.

The features are collinear by construction (``diff = a - b``), so MLlib's gradient methods need from
fifty to many hundreds of passes per model. Newton's method needs about eight, and models with
different penalties or season ranges can share each pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.functions import double, quoted
from courtcast.functions.probability import sigmoid
from courtcast.models import LABEL, SingleClassLabelsError
from courtcast.models.newton import (
    LogisticSettings,
    NewtonSolver,
    has_both_labels,
    compute_moments,
)
from courtcast.models.signature import (
    Signature,
    align,
    feature_array_expr,
    infer_signature,
)

# Tree aggregation fan-in. Executors combine partial sums until at most this many remain to collect.
SUMS_PER_TASK = 128

# Rows are processed in chunks small enough to stay in the CPU cache across models.
ROWS_AT_A_TIME = 1_000


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights for features standardised by ``means`` and ``scales`` (0 if constant)."""

    family: ClassVar[str] = LogisticSettings.family

    signature: Signature
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float
    train_games: int

    def with_chance(self, aligned_df: DataFrame) -> DataFrame:
        """Add the win probability ``chance`` to signature-aligned rows using a SQL expression."""
        terms = [
            f"{double(weight / scale)} * (CAST({quoted(name)} AS DOUBLE) - {double(mean)})"
            for name, mean, scale, weight in zip(
                self.signature, self.means, self.scales, self.weights
            )
            if scale and weight
        ]
        log_odds = " + ".join([double(self.intercept), *terms])
        return aligned_df.selectExpr("*", f"{sigmoid(log_odds)} AS chance")


def fit_logistic(
    rows: DataFrame, settings: LogisticSettings = LogisticSettings()
) -> LogisticModel:
    """Fit a single logistic regression model on labelled feature rows."""
    (model,) = fit_logistic_models(rows, [(settings, "true")])
    if model is None:
        raise SingleClassLabelsError
    return model


def fit_logistic_models(
    rows: DataFrame, problems: Sequence[tuple[LogisticSettings, str]]
) -> list[LogisticModel | None]:
    """Fit one model per (settings, SQL filter) pair, sharing each pass over the data.

    The result is ``None`` for any problem whose filtered rows do not contain both classes.
    """
    signature = infer_signature(rows)
    num_features = len(signature)
    conditions = list(dict.fromkeys(condition for _, condition in problems))
    subset_indices = [conditions.index(condition) for _, condition in problems]
    row_width = num_features + 1 + len(conditions)

    def extract_subsets(block: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        matrix = block.reshape(-1, row_width)
        return [
            (matrix[mask, :num_features], matrix[mask, num_features])
            for mask in matrix[:, num_features + 1 :].T == 1
        ]

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [compute_moments(*subset) for subset in extract_subsets(block)]
        )

    def compute_chunk_derivatives(
        active_solvers: dict[int, NewtonSolver], chunk: np.ndarray
    ) -> np.ndarray:
        subsets = extract_subsets(chunk)
        design_matrices = {}
        sums = []
        for i, solver in active_solvers.items():
            features, labels = subsets[subset_index := subset_indices[i]]
            if subset_index not in design_matrices:
                design_matrices[subset_index] = solver.design(features)
            sums.append(
                solver.design_derivatives(design_matrices[subset_index], labels)
            )
        return np.concatenate(sums)

    def compute_block_derivatives(
        active_solvers: dict[int, NewtonSolver], block: np.ndarray
    ) -> np.ndarray:
        chunk_size = ROWS_AT_A_TIME * row_width
        chunks = np.split(block, range(chunk_size, len(block), chunk_size))
        return sum(compute_chunk_derivatives(active_solvers, chunk) for chunk in chunks)

    passthrough_columns = [column for column in rows.columns if column not in signature]
    subset_flags = [f"coalesce({condition}, false)" for condition in conditions]
    arrays_df = align(rows, signature, passthrough_columns).selectExpr(
        feature_array_expr(signature, LABEL, *subset_flags)
    )
    blocks = (
        arrays_df.toDF("numbers")
        .mapInArrow(_serialize_blocks, "block BINARY")
        .persist()
    )
    try:
        moments = _sum_blocks(blocks, compute_block_moments)
        if moments is None:
            return [None] * len(problems)
        moments = np.split(moments, len(conditions))
        solvers = {
            i: NewtonSolver(settings, moments[subset_indices[i]])
            for i, (settings, _) in enumerate(problems)
            if has_both_labels(moments[subset_indices[i]])
        }
        while active_solvers := {
            i: solver for i, solver in solvers.items() if not solver.done
        }:
            sums = _sum_blocks(
                blocks, partial(compute_block_derivatives, active_solvers)
            )
            for solver, derivatives in zip(
                active_solvers.values(), np.split(sums, len(active_solvers))
            ):
                solver.step(derivatives)
    finally:
        blocks.unpersist()
    models = {
        i: build_model_from_fit(signature, solver) for i, solver in solvers.items()
    }
    return [models.get(i) for i in range(len(problems))]


def build_model_from_fit(signature: Signature, solver: NewtonSolver) -> LogisticModel:
    """Build a model from the solver's current coefficients."""
    *weights, intercept = solver.point.tolist()
    return LogisticModel(
        signature,
        solver.means.tolist(),
        solver.scales.tolist(),
        weights,
        intercept,
        solver.rows,
    )


def _to_binary_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": pa.array([values.tobytes()], pa.binary())})


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary value so later passes skip the row-to-Arrow conversion."""
    for batch in batches:
        yield _to_binary_batch(batch["numbers"].flatten().to_numpy())


def _sum_partition(
    summarise: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        np.frombuffer(block.as_buffer())
        for batch in batches
        for block in batch["block"]
    )
    total = sum(map(summarise, blocks))
    if isinstance(total, np.ndarray):
        yield _to_binary_batch(total)


def _sum_blocks(blocks: DataFrame, summarise: Callable) -> np.ndarray | None:
    """Return the sum of ``summarise`` over all blocks, or ``None`` if there are no blocks."""
    sums_df = blocks.mapInArrow(partial(_sum_partition, summarise), blocks.schema)
    num_partitions = blocks.rdd.getNumPartitions()
    while num_partitions > SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            partial(_sum_partition, np.asarray), blocks.schema
        )
    partial_sums = [np.frombuffer(row.block) for row in sums_df.collect()]
    return sum(partial_sums) if partial_sums else None
