"""Deep random forests, trained in a few passes regardless of tree depth.

MLlib runs one pass per level and serializes the trees as objects on every pass. With millions of
nodes, that costs far more than computing the histograms. Here, only large nodes are split level by
level, using histograms aggregated across tasks. The samples of every other node are shuffled to one
group, which builds the whole subtree locally. The size threshold does not affect the fitted trees.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from courtcast.functions import double, to_aliased_columns
from courtcast.models.signature import Signature, feature_array_expr
from courtcast.models.splits import (
    BINS,
    NODE_DTYPE,
    OPEN,
    Splitter,
    find_leaf_indices,
    compute_histograms,
)
from courtcast.operators.skew import hash_sample, estimate_num_tasks
from courtcast.session import checkpointed
from courtcast.sources.tables import records_to_dataframe

# Maximum number of games shuffled to a single group to build a subtree.
MAX_BRANCH_GAMES = 25_000

# As in MLlib, bin edges are quantiles of a sample of this size. They are then applied to all games.
QUANTILE_SAMPLE_SIZE = 10_000

_TREE_COLUMNS = {"tree_no": "INT", "nodes": "BINARY"}
_NODE_PARTIALS_SCHEMA = "tree_no BIGINT, no BIGINT, piece BINARY"


@dataclass(frozen=True, eq=False)
class DeepForest:
    """A fitted forest: its ``trees`` and the upper bin ``edges`` of each signature feature."""

    family: ClassVar[str] = "random_forest"

    signature: Signature
    edges: list[list[float]]
    trees: list[np.ndarray]

    def with_chance(self, aligned_df: DataFrame) -> DataFrame:
        """Add ``chance``, the leaf win rate averaged over all trees, to signature-aligned rows."""

        @arrow_udf("DOUBLE")
        def predict_probability(features: pa.Array) -> pa.Array:
            samples = _bin_features(features, self.edges)
            tree_probs = (
                (tree["wins"] / tree["games"]).take(find_leaf_indices(tree, samples))
                for tree in self.trees
            )
            return pa.array(sum(tree_probs) / len(self.trees))

        return aligned_df.withColumn(
            "chance", predict_probability(expr(feature_array_expr(self.signature)))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, averaged over trees."""
        total = np.zeros(len(self.signature))
        for tree in self.trees:
            if len(splits := tree[tree["input"] >= 0]):
                gains = np.bincount(splits["input"], splits["gain"], len(total))
                total += gains / gains.sum()
        return dict(zip(self.signature, (total / (total.sum() or 1)).tolist()))

    def save_trees(self, spark: SparkSession, path: str) -> None:
        """Write the trees to Parquet, one row per tree."""
        records = (
            {"tree_no": tree_no, "nodes": tree.tobytes()}
            for tree_no, tree in enumerate(self.trees)
        )
        records_to_dataframe(spark, records, _TREE_COLUMNS).write.parquet(path)


def load_trees(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Load the trees written to ``path`` by ``save_trees``."""
    return [
        np.frombuffer(row.nodes, NODE_DTYPE)
        for row in sorted(spark.read.parquet(path).collect())
    ]


def fit_deep_forest(
    train_df: DataFrame, signature: Signature, num_trees: int, splitter: Splitter
) -> DeepForest:
    """Fit a forest on rows with a unique ``id``, an ``inputs`` feature array and a ``label``."""
    num_games, num_wins = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    edges = _compute_bin_edges(hash_sample(train_df, QUANTILE_SAMPLE_SIZE, ["id"]))
    blocks = train_df.mapInArrow(
        partial(_serialize_blocks, edges), "ids BINARY, labelled BINARY"
    )
    blocks = checkpointed(blocks.repartition(estimate_num_tasks(train_df, num_games)))

    def compute_node_histograms(
        tree_no: int, no: int, node_samples: np.ndarray
    ) -> np.ndarray:
        candidates = splitter.candidates(tree_no, np.array([no]))
        return compute_histograms(
            node_samples,
            np.arange(len(node_samples)),
            np.zeros(len(node_samples), np.intp),
            candidates,
        )

    def split_node(tree_no: int, no: int, partials: list[bytes]) -> np.ndarray:
        node_ids = np.array([no])
        histograms = sum(map(np.frombuffer, partials))
        return np.concatenate(
            splitter.split(node_ids, splitter.candidates(tree_no, node_ids), histograms)
        )

    def build_subtree(tree_no: int, no: int, partials: list[bytes]) -> np.ndarray:
        node_samples = np.frombuffer(b"".join(partials), np.uint8).reshape(
            -1, splitter.inputs + 2
        )
        return splitter.branch(tree_no, no, node_samples)

    trees = [splitter.nodes(*np.array([[1], [num_games], [num_wins]]))] * num_trees
    while any(len(_find_open_node_indices(tree, MAX_BRANCH_GAMES)) for tree in trees):
        trees = _expand_open_nodes(
            blocks,
            splitter,
            trees,
            MAX_BRANCH_GAMES,
            compute_node_histograms,
            split_node,
        )
    trees = _expand_open_nodes(
        blocks, splitter, trees, 0, lambda tree_no, no, samples: samples, build_subtree
    )
    return DeepForest(signature, edges, trees)


def _expand_open_nodes(
    blocks: DataFrame,
    splitter: Splitter,
    trees: Sequence[np.ndarray],
    size_threshold: int,
    map_fn: Callable[[int, int, np.ndarray], np.ndarray],
    reduce_fn: Callable[[int, int, list[bytes]], np.ndarray],
) -> list[np.ndarray]:
    """Expand all open nodes with more than ``size_threshold`` games in a single pass.

    ``map_fn`` computes a partial result from a node's samples in one block. ``reduce_fn`` combines
    a node's partial results into the updated node and its new descendants.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_indices = [_find_open_node_indices(tree, size_threshold) for tree in trees]
        for ids, labelled_rows in _deserialize_blocks(batches):
            for tree_no in np.flatnonzero(list(map(len, open_indices))):
                samples = splitter.draw(tree_no, ids, labelled_rows)
                leaf_indices = find_leaf_indices(trees[tree_no], samples)
                for node_index in open_indices[tree_no]:
                    if len(
                        node_samples := samples.compress(
                            leaf_indices == node_index, axis=0
                        )
                    ):
                        no = trees[tree_no]["no"][node_index]
                        yield _serialize_node_partial(
                            tree_no, no, map_fn(tree_no, no, node_samples)
                        )

    def reduce_group(group: pa.Table) -> pa.Table:
        key = group["tree_no"][0].as_py(), group["no"][0].as_py()
        return pa.table(
            _serialize_node_partial(*key, reduce_fn(*key, group["piece"].to_pylist()))
        )

    grouped_partials = blocks.mapInArrow(map_partition, _NODE_PARTIALS_SCHEMA).groupBy(
        "tree_no", "no"
    )
    chunks_by_tree = [[tree] for tree in trees]
    for tree_no, _, nodes in grouped_partials.applyInArrow(
        reduce_group, _NODE_PARTIALS_SCHEMA
    ).collect():
        chunks_by_tree[tree_no].append(np.frombuffer(nodes, NODE_DTYPE))
    newest_first = (np.concatenate(chunks[::-1]) for chunks in chunks_by_tree)
    return [
        nodes[np.unique(nodes["no"], return_index=True)[1]] for nodes in newest_first
    ]


def _compute_bin_edges(sample_df: DataFrame) -> list[list[float]]:
    """Compute each feature's bin edges: its distinct values if at most ``BINS``, else quantiles."""
    percentiles = ", ".join(double(i / BINS) for i in range(1, BINS))
    distinct_expr = "sort_array(collect_set(value))"
    quantiles_expr = f"percentile(value, array({percentiles}))"
    edges_expr = f"slice(if(size({distinct_expr}) <= {BINS}, {distinct_expr}, array_distinct({quantiles_expr})), 1, {BINS - 1})"
    values_df = sample_df.selectExpr("posexplode(inputs) AS (input, value)")
    return [
        row.edges
        for row in sorted(
            values_df.groupBy("input")
            .agg(*to_aliased_columns(edges=edges_expr))
            .collect()
        )
    ]


def _bin_features(features: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
    return np.column_stack(list(map(np.searchsorted, edges, columns))).astype(np.uint8)


def _serialize_blocks(
    edges: list[list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy().astype(np.uint8)
        labelled_rows = np.column_stack([_bin_features(batch["inputs"], edges), labels])
        ids = batch["id"].to_numpy()
        yield pa.record_batch(
            {"ids": [ids.tobytes()], "labelled": [labelled_rows.tobytes()]}
        )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        ids = np.frombuffer(block["ids"], np.int64)
        yield ids, np.frombuffer(block["labelled"], np.uint8).reshape(len(ids), -1)


def _serialize_node_partial(
    tree_no: int, no: int, values: np.ndarray
) -> pa.RecordBatch:
    columns = {"tree_no": [int(tree_no)], "no": [int(no)], "piece": [values.tobytes()]}
    return pa.record_batch(columns)


def _find_open_node_indices(tree: np.ndarray, size_threshold: int) -> np.ndarray:
    return np.flatnonzero((tree["input"] == OPEN) & (tree["games"] > size_threshold))
