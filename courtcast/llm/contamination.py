"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
Identical windows have the same fingerprint, so joining on fingerprints finds every shared window.
Each match is then extended to the surrounding windows that also occur in the benchmark, and these
are merged into spans.

A benchmark within the size limit is broadcast and joined map-side, so the documents are never
shuffled. Larger benchmarks fall back to the shuffle join in ``fingerprints``, which produces the
same result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from courtcast.llm.arrays import (
    HashIndex,
    to_list_array,
    merge_spans,
    concat_ranges,
    to_struct_array,
    find_run_starts,
)
from courtcast.llm.fingerprints import (
    fingerprints,
    compute_item_fingerprints,
    compute_overlap_by_join,
)
from courtcast.llm.text import WordBatch, make_text_udf

WINDOW_WORDS = 13
MAX_OVERLAP_RATIO = 0.05

# Maximum size of benchmark text to index on the driver and broadcast.
MAX_BROADCAST_BYTES = 16 * 2**20

_OVERLAP_SCHEMA = """STRUCT<
    n_words: BIGINT, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, item_ids: ARRAY<BIGINT>>"""


class _BenchmarkIndex(NamedTuple):
    """Sorted benchmark hashes. The ``item_ids`` for window ``w`` start at ``first_item[w]``."""

    window_sizes: list[int]
    fingerprints: np.ndarray
    windows: np.ndarray
    first_item: np.ndarray
    item_ids: np.ndarray


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_overlap_ratio: float = MAX_OVERLAP_RATIO,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, the ``spans`` of matched words (0-based, end-exclusive), the
    matched word count ``n_hit``, the sorted ``item_ids`` of the matching items, and
    ``contaminated``, which is true if ``n_hit`` is positive and at least
    ``max_overlap_ratio * n_words``.

    Null and empty texts have no words, in both inputs. Each document row is evaluated by text only,
    regardless of its id. Duplicate items count once. Items with a null id still match words but are
    omitted from ``item_ids``.
    """
    overlaps = _with_overlap(
        docs, "doc_id", benchmark, window_size, max_broadcast_bytes
    )
    return _flag_contaminated(overlaps, max_overlap_ratio).select(
        "doc.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_overlap_ratio: float = MAX_OVERLAP_RATIO,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated."""
    overlaps = _with_overlap(docs, "*", benchmark, window_size, max_broadcast_bytes)
    return (
        _flag_contaminated(overlaps, max_overlap_ratio)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def _flag_contaminated(overlaps: DataFrame, max_overlap_ratio: float) -> DataFrame:
    return overlaps.selectExpr(
        "*",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        f"n_hit > 0 AND n_hit >= {max_overlap_ratio}BD * n_words AS contaminated",
    )


def _with_overlap(
    docs: DataFrame,
    passthrough_cols: str,
    benchmark: DataFrame,
    window_size: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return ``passthrough_cols`` as struct ``doc``, plus ``n_words``, ``spans``, ``item_ids``."""
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    items = items.distinct()
    size_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 1)").first()[0]
    if size_bytes > max_broadcast_bytes:
        return compute_overlap_by_join(docs, passthrough_cols, items, window_size)
    overlaps = docs.select(
        struct(passthrough_cols).alias("doc"), _build_overlap_column(items, window_size)
    )
    return overlaps.select("doc", "overlap.*")


def _build_overlap_column(items: DataFrame, window_size: int) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        tuple(_build_benchmark_index(items.toArrow(), window_size))
    )
    overlap_udf = make_text_udf(
        lambda texts: _find_overlap(
            WordBatch(texts), _BenchmarkIndex(*broadcast_index.value)
        ),
        _OVERLAP_SCHEMA,
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again in a filter on its result.
    return overlap_udf.asNondeterministic()("text").alias("overlap")


def _build_benchmark_index(items: pa.Table, window_size: int) -> _BenchmarkIndex:
    words = WordBatch(items["text"].combine_chunks())
    fingerprints_by_size = compute_item_fingerprints(words, window_size)
    window_hashes, item_rows = [], []
    for size, item_fingerprints in fingerprints_by_size.items():
        starts = concat_ranges(
            item_fingerprints.first_window, item_fingerprints.windows
        )
        window_hashes.append(words.grams_at(starts, size))
        item_rows.append(words.row[starts])
    unique_hashes, window_ids = np.unique(
        np.concatenate(window_hashes), return_inverse=True
    )
    postings = pa.table(
        {
            "window": window_ids,
            "item_id": items["item_id"].take(np.concatenate(item_rows)),
        }
    )
    postings = postings.drop_null().sort_by("window")
    return _BenchmarkIndex(
        window_sizes=list(fingerprints_by_size),
        fingerprints=np.unique(
            np.concatenate(
                [
                    item_fingerprints.hash
                    for item_fingerprints in fingerprints_by_size.values()
                ]
            )
        ),
        windows=unique_hashes,
        first_item=np.searchsorted(
            postings["window"].to_numpy(), np.arange(len(unique_hashes) + 1)
        ),
        item_ids=postings["item_id"].to_numpy(),
    )


def _find_overlap(words: WordBatch, index: _BenchmarkIndex) -> pa.Array:
    fingerprint_index = HashIndex(index.fingerprints)
    window_index = HashIndex(index.windows)
    matches = []
    for size in index.window_sizes:
        doc_fingerprints = fingerprints(words, size)
        hits = doc_fingerprints.take(fingerprint_index.find(doc_fingerprints.hash)[0])
        candidate_starts = concat_ranges(hits.first_window, hits.windows)
        matched, window_ids = window_index.find(words.grams_at(candidate_starts, size))
        matches.append(
            [candidate_starts[matched], candidate_starts[matched] + size, window_ids]
        )
    start, end, window_ids = np.concatenate(matches, axis=1)
    item_ids = _collect_item_ids_by_row(
        words.row[start], window_ids, index, len(words.count)
    )
    row, start, end = merge_spans(words.row[start], start, end)
    spans = to_struct_array(start=start - words.first[row], end=end - words.first[row])
    return to_struct_array(
        n_words=words.count,
        spans=to_list_array(row, spans, len(item_ids)),
        item_ids=item_ids,
    )


def _collect_item_ids_by_row(
    row: np.ndarray, window_ids: np.ndarray, index: _BenchmarkIndex, n_rows: int
) -> pa.Array:
    """Collect matching item ids row by row, as a shared prompt's window can occur in every item."""
    item_ids = [[]] * n_rows
    order = np.argsort(row)
    starts = find_run_starts(row[order])
    for row_index, row_window_ids in zip(
        row[order][starts], np.split(window_ids[order], starts[1:])
    ):
        row_window_ids = np.unique(row_window_ids)
        item_offsets = index.first_item[row_window_ids]
        item_indices = concat_ranges(
            item_offsets, index.first_item[row_window_ids + 1] - item_offsets
        )
        item_ids[row_index] = np.unique(index.item_ids[item_indices])
    return pa.array(item_ids, pa.list_(pa.int64()))
