"""Weighted word shingle sets and sketches for estimating text similarity."""

import math

import numpy as np
import pyarrow as pa

from courtcast.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from courtcast.llm.text import SLICE_ROWS, WordBatch

# Pack the row index and shingle hash into one 64-bit key, so a single sort orders by both.
_HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()
_HASH_MASK = np.uint64(2**_HASH_BITS - 1)

# Poisson(1) CDF scaled to 64 bits. A unit square gets one dart per threshold its hash reaches.
_POISSON_THRESHOLDS = [
    np.uint64(sum(math.exp(-1) / math.factorial(k) for k in range(num_darts)) * 2**64)
    for num_darts in range(1, 14)
]
_EMPTY_MINHASH = np.iinfo(np.uint64).max

_PARITY_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 256


class Shingles:
    """The shingles of a slice of texts, weighted by their frequency in each text.

    A text with fewer than ``size`` words forms a single shingle, and one without words has none.
    A shingle of weight ``w`` is expanded into ``w`` numbered cells, so the weighted Jaccard
    similarity of two texts equals the Jaccard similarity of their cell sets.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = WordBatch(texts)
        starts = words.starts(size)
        rows = [words.row[starts]]
        hashes = [words.grams(size)[starts]]
        for word_count in range(1, size):
            rows.append(np.flatnonzero(words.count == word_count))
            hashes.append(words.grams_at(words.first[rows[-1]], word_count))
        row = np.concatenate(rows)
        keys = np.sort(
            row.astype(np.uint64) << _HASH_BITS | np.concatenate(hashes) & _HASH_MASK
        )
        occurrence = concat_ranges(0, np.diff(find_run_starts(keys), append=len(keys)))
        self.cells = mix_hash(keys & _HASH_MASK, occurrence)
        self.row = (keys >> _HASH_BITS).view(np.int64)
        self.weight = np.bincount(row, minlength=len(texts))

    def signatures(self, length: int) -> np.ndarray:
        """Compute a DartMinHash signature for each text (Christiani, 2020).

        Each shingle's hash seeds a Poisson process of darts in the weight-rank plane and assigns
        each dart to a signature bucket. A text selects the darts below its shingles' weights and
        keeps the lowest-ranked dart per bucket. The probability that two texts match in a bucket
        equals their weighted Jaccard similarity.

        Ranks are visited only until every bucket is filled, which takes about
        ``length * log(length)`` darts, whereas plain MinHash needs ``length`` hashes per shingle.
        """
        minhashes = np.full((len(self.weight), length), _EMPTY_MINHASH)
        next_rank = np.zeros(len(self.weight), np.int64)
        unfilled = np.flatnonzero(self.weight)
        num_darts = length * math.log(length + 1)
        while len(unfilled):
            num_ranks = np.ceil(num_darts / self.weight[unfilled]).astype(np.int64)
            self._throw(
                minhashes,
                np.repeat(unfilled, num_ranks),
                concat_ranges(next_rank[unfilled], num_ranks),
            )
            next_rank[unfilled] += num_ranks
            unfilled = unfilled[(minhashes[unfilled] == _EMPTY_MINHASH).any(axis=1)]
            num_darts = length
        return minhashes

    def _throw(self, minhashes: np.ndarray, row: np.ndarray, rank: np.ndarray) -> None:
        """Update ``minhashes`` with darts in ``[rank, rank + 1)``, one unit square per cell."""
        length = minhashes.shape[1]
        cell_counts = self.weight[row]
        rank = np.repeat(rank.astype(np.uint64), cell_counts)
        square_hash = mix_hash(
            self.cells[
                concat_ranges(lengths_to_offsets(self.weight)[row], cell_counts)
            ],
            rank,
        )
        row_offset = np.repeat(row * length, cell_counts)
        for dart_number, threshold in enumerate(_POISSON_THRESHOLDS, 1):
            hits = np.flatnonzero(square_hash >= threshold)
            if not len(hits):
                break
            square_hash = square_hash[hits]
            rank = rank[hits]
            row_offset = row_offset[hits]
            dart_hash = mix_hash(square_hash, dart_number)
            bucket = ((dart_hash & 0xFFFFFF) * length >> 24).view(np.int64)
            np.minimum.at(
                minhashes.ravel(), row_offset + bucket, rank << 40 | dart_hash >> 24
            )

    def parities(self) -> pa.Array:
        """Build a parity bitmap per text, sized to a power of two. Each cell flips one bit."""
        min_bits = np.maximum(self.weight * _PARITY_BITS_PER_SHINGLE, _MIN_PARITY_BITS)
        num_bits = 2 ** np.ceil(np.log2(min_bits)).astype(np.int64)
        offsets = lengths_to_offsets(num_bits)
        bit_idx = offsets[self.row] + (
            self.cells.view(np.int64) & (num_bits - 1)[self.row]
        )
        parity_bits = (np.bincount(bit_idx, minlength=offsets[-1]) & 1).astype(bool)
        return to_binary_array(np.packbits(parity_bits), offsets // 8)

    def similarity(self, other: "Shingles") -> np.ndarray:
        """Compute the row-wise weighted Jaccard similarity with ``other``."""
        cells = np.sort(np.concatenate([self._cells_by_row(), other._cells_by_row()]))
        shared_cells = cells[1:][cells[1:] == cells[:-1]]
        intersection = np.bincount(
            (shared_cells >> _HASH_BITS).view(np.int64), minlength=len(self.weight)
        )
        return intersection / np.maximum(self.weight + other.weight - intersection, 1)

    def _cells_by_row(self) -> np.ndarray:
        return self.row.astype(np.uint64) << _HASH_BITS | self.cells & _HASH_MASK


class SimilarityBound:
    """An upper bound on similarity from ``Shingles.parities`` (Sandes et al., "Bitmap Filter").

    Shared cells flip the same bits, so the Hamming distance between two bitmaps is at most the
    number of differing cells. Near a similarity of 0.8, the bound is about 0.01 too high.
    """

    def __init__(self, weight: pa.Array, parity: pa.Array):
        self._weight = weight.to_numpy()
        self._words, self._bounds = flatten_binary_array(parity, np.uint64)
        self._width = np.diff(self._bounds)
        self._folded = {width: self._fold(width) for width in np.unique(self._width)}

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the similarity upper bound for each pair of rows."""
        distance = np.empty(len(a), np.int64)
        min_width = np.minimum(self._width[a], self._width[b])
        for width, (bitmap_idx, bitmaps) in self._folded.items():
            if len(pairs := np.flatnonzero(min_width == width)):
                diff_bits = (
                    bitmaps[bitmap_idx[a[pairs]]] ^ bitmaps[bitmap_idx[b[pairs]]]
                )
                distance[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        distance = np.maximum(distance, np.abs(self._weight[a] - self._weight[b]))
        total_weight = self._weight[a] + self._weight[b]
        return (total_weight - distance) / np.maximum(total_weight + distance, 1)

    def _fold(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold the bitmaps of at least ``width`` words down to that width.

        Return each row's index into the folded bitmaps, followed by the bitmaps.
        """
        mask = self._width >= width
        chunks = self._words[
            concat_ranges(self._bounds[:-1][mask], self._width[mask])
        ].reshape(-1, width)
        chunk_offsets = lengths_to_offsets(self._width[mask] // width)[:-1]
        return np.cumsum(mask) - 1, np.bitwise_xor.reduceat(chunks, chunk_offsets)
