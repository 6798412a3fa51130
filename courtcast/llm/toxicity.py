"""A toxicity classifier using FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed word n-grams and skip-grams, with per-coordinate learning rates. L1
regularization keeps most weights at exactly 0, so the model is small enough to broadcast and
scoring needs no shuffle.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from courtcast.functions import to_aliased_columns
from courtcast.llm.arrays import (
    SPLITMIX_GAMMA,
    HashIndex,
    distinct_pairs,
    mix_hash,
    find_run_starts,
)
from courtcast.llm.text import (
    WordBatch,
    iter_text_slices,
    make_text_udf,
    configure_arrow_batch_size,
)
from courtcast.operators.skew import hash_sample
from courtcast.session import written

THRESHOLD = 0.5

# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)

# A constant feature present in every text. Its weight is the intercept.
_INTERCEPT_HASH = 0
_INTERCEPT_VALUE = 4.0

# Pseudocount for smoothing each feature's toxicity rate towards the base rate.
_PRIOR_PSEUDOCOUNT = 4


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters and training limits.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. At most
    ``max_training_rows`` labelled documents are sampled by hash and partitioned into shards of
    about ``shard_bytes`` of text. Shards are trained in parallel and their weights averaged. The
    model keeps the ``max_weights`` weights with the largest magnitude.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4
    max_training_rows: int = 100_000
    shard_bytes: int = 24 * 2**20
    max_weights: int = 2**20

    def weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and the gradient norms."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature hashes and their weights."""

    inputs: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null or empty texts use only the intercept."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.inputs, self.weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, weights = broadcast_model.value
            index = HashIndex(features)
            matches = [
                (row, *index.find(hashes))
                for row, hashes in _iter_hashed_features(texts)
            ]
            row, feature_idx = distinct_pairs(
                np.concatenate([row[match_idx] for row, match_idx, _ in matches]),
                np.concatenate([feature_idx for _, _, feature_idx in matches]),
            )
            return pa.array(
                _sigmoid(np.bincount(row, weights[feature_idx], len(texts)))
            )

        return make_text_udf(predict_proba, "DOUBLE")(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Identical texts are deduplicated and their labels averaged.
    The result does not depend on row order or partitioning. Without any labelled text, every score
    is 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic")
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample = hash_sample(valid_labels, config.max_training_rows, valid_labels.columns)
    labelled = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sample), "doc_id"
    )
    examples = written(
        labelled.groupBy("text").agg(*to_aliased_columns(toxic="avg(toxic)"))
    )
    total_bytes = examples.selectExpr(
        "coalesce(sum(octet_length(text) + 1), 1)"
    ).first()[0]
    num_shards = math.ceil(total_bytes / config.shard_bytes)
    weights = (
        examples.selectExpr("*", "xxhash64(text) AS turn")
        .repartitionById(num_shards, expr(f"int(pmod(turn, {num_shards}))"))
        .sortWithinPartitions("turn")
        .mapInArrow(
            lambda shard: _train_ftrl_shard(shard, config),
            "input BIGINT, weight DOUBLE",
        )
        .groupBy("input")
        .agg(*to_aliased_columns(weight=f"sum(weight) / {num_shards}"))
    )
    top_weights = weights.orderBy(F.abs("weight").desc(), "input").limit(
        config.max_weights
    )
    model = top_weights.toArrow().sort_by("input")
    return ToxicityModel(
        model["input"].to_numpy().astype(np.uint32), model["weight"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``.

    A model with no weights is uninformative, so it keeps all rows.
    """
    return docs.filter(model.score("text") < threshold) if len(model.inputs) else docs


def _train_ftrl_shard(
    shard: Iterator[pa.RecordBatch], config: FtrlConfig
) -> Iterator[pa.RecordBatch]:
    """Run online FTRL updates over one shard and yield the final nonzero weights."""
    features, examples, labels = _examples(shard)
    values = _compute_log_count_ratios(examples, labels, len(features))
    z = np.zeros(len(features))
    grad_norm = np.zeros(len(features))
    for _ in range(config.epochs):
        for active, label in zip(examples, labels):
            value = values[active]
            old_norm = grad_norm[active]
            weight = config.weights(z[active], old_norm)
            gradient = (_sigmoid((weight * value).sum()) - label) * value
            grad_norm[active] = new_norm = np.sqrt(old_norm**2 + gradient**2)
            z[active] += gradient - (new_norm - old_norm) / config.alpha * weight
    weights = config.weights(z, grad_norm) * values
    nonzero = np.flatnonzero(weights)
    yield pa.record_batch(
        {"input": features[nonzero].astype(np.int64), "weight": weights[nonzero]}
    )


def _examples(
    shard: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the features seen in multiple texts, each text's feature indices, and the labels."""
    chunks, labels = deque(), []
    for batch in shard:
        labels += batch["toxic"].to_pylist()
        for rows in iter_text_slices(batch["text"]):
            row, hashes = distinct_pairs(
                *map(np.concatenate, zip(*_iter_hashed_features(batch["text"][rows])))
            )
            chunks.append((find_run_starts(row), hashes.astype(np.uint32)))
    repeated = [np.array([_INTERCEPT_HASH], np.uint32)]
    for prefix in range(
        16 if chunks else 0
    ):  # Bucket by hash prefix to avoid a full sorted copy.
        bucket = np.sort(
            np.concatenate([hashes[hashes >> 28 == prefix] for _, hashes in chunks])
        )
        duplicates = bucket[1:][bucket[1:] == bucket[:-1]]
        repeated.append(duplicates[find_run_starts(duplicates)])
    features = np.concatenate(repeated)
    features = features[find_run_starts(features)]
    index, examples = HashIndex(features), []
    while chunks:
        starts, hashes = chunks.popleft()
        match_idx, feature_idx = index.find(hashes)
        examples += np.split(
            feature_idx.astype(np.int32), np.searchsorted(match_idx, starts[1:])
        )
    return features, examples, np.array(labels)


def _compute_log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's absolute log-count ratio: how far it shifts the log odds of toxicity.

    This feature scaling (Wang and Manning, 2012) keeps the many neutral words of a long text from
    outweighing the few discriminative ones.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_counts = np.full(num_features, _PRIOR_PSEUDOCOUNT * base_rate)
    clean_counts = np.full(num_features, _PRIOR_PSEUDOCOUNT * (1 - base_rate))
    for active, label in zip(examples, labels):
        toxic_counts[active] += label
        clean_counts[active] += 1 - label
    values = np.abs(np.log(toxic_counts / clean_counts * (1 - base_rate) / base_rate))
    values[_INTERCEPT_HASH] = _INTERCEPT_VALUE
    return values


def _iter_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and 32-bit hashes for each feature type, without deduplicating."""
    words = WordBatch(texts)
    yield np.arange(len(texts)), np.full(len(texts), _INTERCEPT_HASH, np.uint32)
    yield words.row, words.hash.astype(np.uint32)
    for distance in _PAIR_DISTANCES:
        starts = words.starts(distance + 1)
        pair_hashes = mix_hash(
            words.hash[starts] * SPLITMIX_GAMMA + words.hash[starts + distance],
            distance,
        )
        yield words.row[starts], pair_hashes.astype(np.uint32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
