"""Random forest primitives: bootstrapping, feature subsampling, histograms and split selection.

A *tree* is a ``NODE_DTYPE`` array sorted by node ID (``no``): the root is 1, and the children of
``n`` are ``2n`` and ``2n + 1``. A *sample* is one game encoded as a row of bytes: the bin of each
feature, the label and the bootstrap weight. Sampling is hash-based and deterministic across tasks.
"""

import math
from dataclasses import dataclass

import numpy as np

BINS = 32

# A sample goes to the right child if its bin for feature ``input`` is greater than ``bin``.
NODE_DTYPE = np.dtype(
    [
        ("no", "<i4"),
        ("games", "<i4"),
        ("wins", "<i4"),
        ("input", "<i2"),
        ("bin", "u1"),
        ("gain", "<f4"),
    ]
)

# Sentinel values for ``input``: a leaf node, and a node not yet evaluated for splitting.
LEAF, OPEN = -1, -2

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


@dataclass(frozen=True)
class Splitter:
    """Splits nodes by Gini impurity, considering ``tried`` of the ``inputs`` features per node."""

    inputs: int
    tried: int
    depth: int
    min_leaf_rows: int
    seed: int

    def draw(
        self, tree_no: int, ids: np.ndarray, labelled_rows: np.ndarray
    ) -> np.ndarray:
        """Draw a tree's Poisson bootstrap sample from binned, labelled rows, appending weights."""
        uniforms = _splitmix64(_splitmix64(ids) + self._key(tree_no)) / 2.0**64
        weights = np.searchsorted(_POISSON_CDF, uniforms).astype(np.uint8)
        return np.column_stack([labelled_rows, weights]).compress(weights > 0, axis=0)

    def candidates(self, tree_no: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample the candidate feature indices for each node."""
        node_seeds = _splitmix64(node_ids.astype(np.uint64) + self._key(tree_no))
        feature_hashes = _splitmix64(
            node_seeds[:, None] + np.arange(self.inputs, dtype=np.uint64)
        )
        return np.sort(np.argpartition(feature_hashes, self.tried - 1)[:, : self.tried])

    def split(
        self, node_ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best split. Return the nodes and the two children of each non-leaf."""
        cumulative = (
            histograms.reshape(len(node_ids), self.tried, BINS, 2)
            .cumsum(2)
            .reshape(len(node_ids), -1, 2)
        )
        left_counts = cumulative[..., 0] + cumulative[..., 1]
        left_wins = cumulative[..., 1]
        counts = left_counts[:, -1:]
        wins = left_wins[:, -1:]
        gains = 2 * np.square(left_wins * counts - wins * left_counts)
        gains /= np.maximum(left_counts * (counts - left_counts) * counts, 1)
        gains *= np.minimum(left_counts, counts - left_counts) >= self.min_leaf_rows
        node_indices = np.arange(len(node_ids))
        best = gains.argmax(axis=1)

        nodes = self.nodes(node_ids, counts[:, 0], wins[:, 0])
        is_split = gains[node_indices, best] > 0
        nodes["input"] = np.where(
            is_split, candidates[node_indices, best // BINS], LEAF
        )
        nodes["bin"], nodes["gain"] = best % BINS, gains[node_indices, best]
        left = self.nodes(
            2 * node_ids, left_counts[node_indices, best], left_wins[node_indices, best]
        )
        right = self.nodes(
            2 * node_ids + 1,
            *(nodes[field] - left[field] for field in ("games", "wins"))
        )
        return nodes, np.column_stack([left, right])[is_split].ravel()

    def branch(self, tree_no: int, node_id: int, samples: np.ndarray) -> np.ndarray:
        """Build the subtree rooted at ``node_id`` from all of that node's samples."""
        subtree, node_ids = [], np.array([node_id])
        row_indices = np.arange(len(samples))
        node_indices = np.zeros(len(samples), np.intp)
        while len(node_ids):
            candidates = self.candidates(tree_no, node_ids)
            histograms = compute_histograms(
                samples, row_indices, node_indices, candidates
            )
            nodes, children = self.split(node_ids, candidates, histograms)
            is_open = children["input"] == OPEN
            subtree += [nodes, children[~is_open]]
            row_indices, node_indices = _route_to_children(
                nodes, samples, row_indices, node_indices
            )
            is_active = is_open[node_indices]
            row_indices = row_indices[is_active]
            node_indices = (np.cumsum(is_open) - 1)[node_indices[is_active]]
            node_ids = children["no"][is_open]
        return np.concatenate(subtree)

    def nodes(
        self, node_ids: np.ndarray, counts: np.ndarray, wins: np.ndarray
    ) -> np.ndarray:
        """Create nodes, marked ``LEAF`` if at maximum depth, too small or pure, else ``OPEN``."""
        nodes = np.zeros(len(node_ids), NODE_DTYPE)
        nodes["no"], nodes["games"], nodes["wins"] = node_ids, counts, wins
        can_split = (node_ids < 2**self.depth) & (counts >= 2 * self.min_leaf_rows)
        nodes["input"] = np.where(can_split & (wins > 0) & (wins < counts), OPEN, LEAF)
        return nodes

    def _key(self, tree_no: int) -> np.ndarray:
        return _splitmix64(_splitmix64(np.array([self.seed])) + np.uint64(tree_no))


def compute_histograms(
    samples: np.ndarray,
    row_indices: np.ndarray,
    node_indices: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Sum bootstrap weights by node, candidate feature, bin and label, given each row's node."""
    row_offsets = row_indices * samples.shape[1]
    num_candidates = candidates.shape[1]
    labels, weights = (
        samples.take(row_offsets + (samples.shape[1] - end_offset))
        for end_offset in (2, 1)
    )
    flat_indices = (node_indices * (num_candidates * BINS * 2) + labels)[
        :, None
    ] + np.arange(num_candidates) * (BINS * 2)
    flat_indices += 2 * samples.take(
        row_offsets[:, None] + candidates.take(node_indices, axis=0)
    )
    return np.bincount(
        flat_indices.ravel(),
        weights.astype(float).repeat(num_candidates),
        candidates.size * BINS * 2,
    )


def find_leaf_indices(tree: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Return the index in ``tree`` of the leaf or open node that each sample reaches."""
    is_split = tree["input"] >= 0
    # Unsplit nodes point to themselves.
    left_child_indices = np.where(
        is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(tree))
    )
    split_features = np.maximum(tree["input"], 0)
    split_bins = np.where(is_split, tree["bin"], BINS)
    row_offsets = np.arange(len(samples)) * samples.shape[1]
    node_indices = np.zeros(len(samples), np.intp)
    for _ in range(int(tree["no"][-1]).bit_length() - 1):
        goes_right = samples.take(
            row_offsets + split_features.take(node_indices)
        ) > split_bins.take(node_indices)
        node_indices = left_child_indices.take(node_indices) + goes_right
    return node_indices


def _route_to_children(
    nodes: np.ndarray,
    samples: np.ndarray,
    row_indices: np.ndarray,
    node_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and child node index of each sample whose node was split."""
    is_split = nodes["input"] >= 0
    row_indices = row_indices[is_split[node_indices]]
    node_indices = node_indices[is_split[node_indices]]
    goes_right = samples[row_indices, nodes["input"].take(node_indices)] > nodes[
        "bin"
    ].take(node_indices)
    return row_indices, (2 * np.cumsum(is_split) - 2)[node_indices] + goes_right


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash an integer array with SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
