"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.operators.scans import compute_group_ids
from courtcast.session import written

# Number of Arrow batches of edges that a task contracts at once.
CONTRACTED_BATCHES = 100


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return an edge from each node to the minimum node of its component, excluding self-loops.

    Edges have the BIGINT columns ``high >= low``, and ``keys`` that identify independent graphs.
    Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), except that the
    small-star step contracts all edges in a partition, which eliminates most iterations.
    """
    # Contracting before the first shuffle reduces a high-degree node to one edge per partition.
    edges = _contract_partitions(edges.select(*keys, "high", "low"), keys)
    while True:
        edges = written(_contract_partitions(edges.repartition(*keys, "high"), keys))
        if _is_star_forest(edges, keys):
            return edges.distinct()
        edges = _large_star(edges, keys)


def label_nodes(
    graph_ids: np.ndarray, high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find connected components in memory, where ``graph_ids`` identifies each edge's graph.

    Returns, for each node, the index of an incident edge, the node id, and the index of the minimum
    node in its component.
    """
    node_ids, ranks = np.unique(np.concatenate([high, low]), return_inverse=True)
    nodes, first_indices, endpoints = np.unique(
        np.tile(graph_ids, 2) * len(node_ids) + ranks,
        return_index=True,
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    src, dst = np.split(endpoints, 2)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return first_indices % len(high), node_ids[ranks[first_indices]], parents


def _contract_partitions(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Contract the edges within each partition into star graphs."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap: list[pa.RecordBatch] = []
        for chunk in batched(filter(len, batches), CONTRACTED_BATCHES):
            batch = pa.concat_batches([*overlap, *chunk])
            overlap = [batch[-1:]]  # Connects a node's edges across chunk boundaries.
            edge_indices, node_ids, root_indices = label_nodes(
                compute_group_ids(batch, keys),
                batch["high"].to_numpy(),
                batch["low"].to_numpy(),
            )
            is_leaf = node_ids != node_ids[root_indices]
            key_arrays = [batch[key].take(edge_indices[is_leaf]) for key in keys]
            yield pa.record_batch(
                [*key_arrays, node_ids[is_leaf], node_ids[root_indices[is_leaf]]],
                schema=batch.schema,
            )

    return edges.sortWithinPartitions(*keys, "high", "low").mapInArrow(
        contract, edges.schema
    )


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Materialize first: Spark only splits a skewed join if the join itself shuffles both sides.
    min_neighbours = written(
        edges.groupBy(*keys, "high").agg(*to_aliased_columns(lowest="min(low)"))
    )
    joined_edges = edges.join(
        min_neighbours.withColumnRenamed("high", "low"), [*keys, "low"], "left"
    )
    return joined_edges.selectExpr(*keys, "high", "coalesce(lowest, low) AS low")


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    symmetric_edges = edges.selectExpr(
        *keys, "stack(2, high, low, low, high) AS (node, other)"
    )
    neighbour_bounds = symmetric_edges.groupBy(*keys, "node").agg(
        *to_aliased_columns(lowest="min(other)", highest="max(other)")
    )
    return neighbour_bounds.filter("lowest < node AND lowest < highest").isEmpty()
