"""Vectorized NumPy and Arrow helpers that process values from many rows as one flat array."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two multipliers.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FILTER_BITS = 22


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each ``salt`` gives an independent hash function."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * SPLITMIX_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two arrays of unsigned 32-bit integers."""
    packed = np.sort(a.astype(np.int64) << 32 | b)
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Positions must increase across rows."""
    order = np.argsort(start, kind="stable")
    row = row[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(row), bool)
    is_new_span[1:] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    return row[is_new_span], start[is_new_span], max_end[np.roll(is_new_span, -1)]


class HashIndex:
    """Lookup index over sorted, distinct hashes. A leading-bit prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._shift = 8 * keys.itemsize - _FILTER_BITS
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and the indices of the keys they match."""
        candidates = np.flatnonzero(self._possible[hashes >> self._shift])
        key_indices = np.searchsorted(self._keys, hashes[candidates]).clip(
            max=len(self._keys) - 1
        )
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists, one per row. Values must be sorted by ``row``."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(n_rows + 1)), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary_array`` for a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
