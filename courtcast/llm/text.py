"""Vectorized word splitting and hashing for batches of texts, without per-word Python objects.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Words and n-grams are compared by 64-bit hashes. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from courtcast.llm.arrays import (
    SPLITMIX_GAMMA,
    to_binary_array,
    flatten_binary_array,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Limit how much text a task processes at a time to keep intermediate arrays small.
SLICE_BYTES = 2**19
SLICE_ROWS = 2**10

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Translation table that lowercases word bytes and maps all other bytes to 0.
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows, and several copies of each batch are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into row slices of at most ``SLICE_BYTES`` plus one text."""
    sizes = (
        pc.binary_length(texts)
        .fill_null(0)
        .to_numpy()
        .clip(min=SLICE_BYTES // SLICE_ROWS)
    )
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to its input columns one slice at a time.

    Slices come from ``iter_text_slices`` on the first column, which must hold the text.
    """
    configure_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[rows] for column in columns))
            for rows in iter_text_slices(columns[0])
        ]
        return pa.chunked_array(
            [r.cast(arrow_type) for r in results], arrow_type
        ).combine_chunks()

    return apply


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each terminated by a newline."""

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.bounds = flatten_binary_array(terminated)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def code_points(self, row: np.ndarray, byte_offset: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        start = self.bounds[row]
        num_continuations = np.searchsorted(
            continuations, byte_offset
        ) - np.searchsorted(continuations, start)
        return byte_offset - start - num_continuations

    def replaced(
        self, start: np.ndarray, end: np.ndarray, replacement: bytes = b""
    ) -> pa.Array:
        """Return the texts as binary values with sorted, disjoint spans of ``data`` replaced."""
        delete_idx = np.sort(
            np.concatenate([concat_ranges(start, end - start), self.bounds[1:] - 1])
        )
        insert_idx = np.repeat(
            start - np.searchsorted(delete_idx, start), len(replacement)
        )
        insert_bytes = np.frombuffer(replacement * len(start), np.uint8)
        offsets = self.bounds - np.searchsorted(delete_idx, self.bounds)
        offsets += len(replacement) * np.searchsorted(start, self.bounds)
        return to_binary_array(
            np.insert(np.delete(self.data, delete_idx), insert_idx, insert_bytes),
            offsets,
        )


class Minimisers(NamedTuple):
    """Word n-grams, each with the minimum hash in ``windows`` consecutive sliding windows."""

    position: np.ndarray
    hash: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Minimisers":
        return Minimisers(*(field[indices] for field in self))


class WordBatch:
    """The words of a batch of texts, stored as flat arrays.

    Per word: ``hash``, ``row``, and the ``start`` and ``end`` byte offsets in ``texts.data``.
    Per text: the word ``count`` and the index of its ``first`` word.
    """

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(column)
        normalized = self.texts.data.tobytes().translate(_WORD_BYTES)
        is_word_byte = np.frombuffer(normalized, np.uint8) != 0
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.start = boundaries[0::2].copy()
        self.end = boundaries[1::2].copy()
        self.hash = hash_byte_ranges(normalized, self.start, self.end - self.start)
        offsets = np.searchsorted(self.start, self.texts.bounds)
        self.first = offsets[:-1]
        self.count = np.diff(offsets)
        self.row = np.repeat(np.arange(len(self.count)), self.count)

    def starts(self, size: int) -> np.ndarray:
        """Return the start positions of the n-grams of ``size`` words that fit within one text."""
        return concat_ranges(self.first, np.maximum(self.count - size + 1, 0))

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words at each position. Only valid at ``starts(size)``."""
        hashes, covered = self.hash, 1
        while covered < size:
            step = min(covered, size - covered)
            hashes = mix_hash(hashes[:-step] * SPLITMIX_GAMMA + hashes[step:])
            covered = covered + step
        return hashes

    def grams_at(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Hash the n-grams of ``size`` words at ``positions``.

        This is cheaper than ``grams`` for a few positions, but produces different hashes.
        """
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(size):
            hashes = mix_hash(hashes + self.hash[positions + offset], 1)
        return hashes

    def minimisers(self, ngram_size: int, window_size: int) -> Minimisers:
        """Select the leftmost minimum-hash n-gram in each sliding window of ``window_size`` words.

        The selection depends only on the window, so identical windows select the same n-gram.
        """
        hashes = self.grams(ngram_size)
        min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered <= window_size - ngram_size:
            step = min(covered, window_size - ngram_size + 1 - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        starts = self.starts(window_size)
        selected = (min_keys[starts] & 0xFFFFFFFF).view(np.int64)
        run_starts = find_run_starts(selected)
        position = selected[run_starts]
        return Minimisers(
            position,
            hashes[position],
            starts[run_starts],
            np.diff(run_starts, append=len(selected)),
        )


def hash_byte_ranges(data: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash ranges of ``data`` in 8-byte blocks. Trailing zero bytes may not affect the hash."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = mix_hash(blocks[start] & _LEADING_BYTE_MASKS[np.minimum(length, 8)])
    long_ranges = np.flatnonzero(length > 8)
    num_extra_blocks = (length[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, num_extra_blocks)
    block_idx = concat_ranges(1, num_extra_blocks)
    mask = _LEADING_BYTE_MASKS[np.minimum(length[range_idx] - 8 * block_idx, 8)]
    np.add.at(
        hashes,
        range_idx,
        mix_hash(blocks[start[range_idx] + 8 * block_idx] & mask, block_idx),
    )
    return hashes
