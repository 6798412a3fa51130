"""Winnowing fingerprints, and a shuffle join on them for benchmarks too large to broadcast.

Documents are fingerprinted once, regardless of benchmark size. A fixed-size bitmap filters out most
of their fingerprints before the shuffle; as it saturates, only the false positive rate grows.

Each benchmark table is deduplicated and materialised before it is joined. A passage quoted by many
documents therefore causes no join fan-out, and adaptive query execution can split the skewed
partition.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, struct

from courtcast.functions import to_aliased_columns
from courtcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from courtcast.llm.text import Minimisers, WordBatch, make_text_udf
from courtcast.session import written

# Bitmap size in 64-bit words (16 MB).
_BITMAP_WORDS = 2**21

# The id distinguishes documents with identical text; the hash distinguishes texts that share an id.
_DOC_KEY = "struct(doc_id, xxhash64(text) AS version)"

# Each fingerprint, with the hashes of the consecutive ``size``-word windows that selected it.
_FINGERPRINTS_SCHEMA = """ARRAY<STRUCT<
    fingerprint: BIGINT, size: INT, first_window: BIGINT, windows: ARRAY<BIGINT>>>"""


def fingerprints(words: WordBatch, window: int) -> Minimisers:
    """Select k-gram fingerprints by winnowing, with k just over half the window size.

    For a 13-word window, about one k-gram in four is kept.
    """
    return words.minimisers(window // 2 + 1, window)


def compute_item_fingerprints(items: WordBatch, window: int) -> dict[int, Minimisers]:
    """Return benchmark item fingerprints keyed by window size, which is capped at each item's length."""
    window_sizes = np.minimum(items.count, window)
    fingerprints_by_size = {}
    for size in np.unique(window_sizes[window_sizes > 0]).tolist() or [window]:
        minimisers = fingerprints(items, size)
        fingerprints_by_size[size] = minimisers.take(
            window_sizes[items.row[minimisers.position]] == size
        )
    return fingerprints_by_size


def compute_overlap_by_join(
    docs: DataFrame, passthrough_cols: str, items: DataFrame, window: int
) -> DataFrame:
    """Compute each document's overlap with the benchmark items using a shuffle join.

    Returns ``passthrough_cols`` as the struct ``doc``, with ``n_words``, ``spans`` and ``item_ids``.
    """
    item_fingerprints = written(
        items.select("item_id", inline(_build_item_fingerprints_column(window)))
    )
    window_sizes = item_fingerprints.selectExpr("collect_set(size)").first()[0] or [
        window
    ]
    benchmark_hashes = written(item_fingerprints.select("fingerprint").distinct())
    window_item_sets, item_set_members = _build_item_sets(item_fingerprints)

    doc_fingerprints = docs.select(
        *to_aliased_columns(doc_key=_DOC_KEY),
        _build_doc_fingerprints_column(benchmark_hashes, window_sizes).alias("scan"),
    )
    doc_fingerprints = written(doc_fingerprints.select("doc_key", "scan.*"))
    candidates = doc_fingerprints.selectExpr("doc_key", "inline(fingerprints)").join(
        benchmark_hashes, "fingerprint", "semi"
    )
    matched_windows = written(
        candidates.selectExpr("*", "posexplode(windows) AS (step, words)")
        .join(window_item_sets, "words")
        .selectExpr(
            "doc_key", "item_set", "first_window + step AS start", "start + size AS end"
        )
        .distinct()
    )
    item_ids = (
        matched_windows.select("doc_key", "item_set")
        .distinct()
        .join(item_set_members, "item_set")
        .groupBy("doc_key")
        .agg(*to_aliased_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return (
        docs.select(
            struct(passthrough_cols).alias("doc"), *to_aliased_columns(doc_key=_DOC_KEY)
        )
        .join(
            doc_fingerprints.groupBy("doc_key").agg(
                *to_aliased_columns(n_words="max(n_words)")
            ),
            "doc_key",
        )
        .join(_merge_document_spans(matched_windows), "doc_key", "left")
        .join(item_ids, "doc_key", "left")
        .select(
            "doc",
            "n_words",
            *to_aliased_columns(
                spans="coalesce(spans, array())", item_ids="coalesce(item_ids, array())"
            ),
        )
    )


def _build_item_fingerprints_column(window: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        return _to_fingerprint_lists(words, compute_item_fingerprints(words, window))

    return make_text_udf(fingerprint_batch, _FINGERPRINTS_SCHEMA)("text")


def _build_doc_fingerprints_column(
    benchmark_hashes: DataFrame, window_sizes: Sequence[int]
) -> Column:
    """Build a column with each text's ``n_words`` and its bitmap-filtered ``fingerprints``.

    The filter keeps every fingerprint in ``benchmark_hashes``, but may also keep false positives.
    """
    slot_expr = f"shiftrightunsigned(fingerprint, 6) % {_BITMAP_WORDS}"
    bits_expr = "bit_or(shiftleft(1L, int(fingerprint & 63)))"
    occupied_slots = (
        benchmark_hashes.groupBy(*to_aliased_columns(slot=slot_expr))
        .agg(*to_aliased_columns(bits=bits_expr))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.uint64)
    bitmap[occupied_slots["slot"].to_numpy()] = (
        occupied_slots["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = benchmark_hashes.sparkSession.sparkContext.broadcast(bitmap)

    def filter_by_bitmap(minimisers: Minimisers) -> Minimisers:
        slot_bits = broadcast_bitmap.value[(minimisers.hash >> 6) % _BITMAP_WORDS]
        return minimisers.take(slot_bits >> (minimisers.hash & 63) & 1 == 1)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        candidates = {
            size: filter_by_bitmap(fingerprints(words, size)) for size in window_sizes
        }
        return to_struct_array(
            n_words=words.count, fingerprints=_to_fingerprint_lists(words, candidates)
        )

    return make_text_udf(
        fingerprint_batch,
        f"STRUCT<n_words: BIGINT, fingerprints: {_FINGERPRINTS_SCHEMA}>",
    )("text")


def _to_fingerprint_lists(
    words: WordBatch, fingerprints_by_size: Mapping[int, Minimisers]
) -> pa.Array:
    """Return one list of fingerprints per text, matching ``_FINGERPRINTS_SCHEMA``."""
    row_chunks, entry_chunks = [], []
    for size, minimisers in fingerprints_by_size.items():
        row_chunks.append(row_indices := words.row[minimisers.position])
        window_hashes = words.grams_at(
            concat_ranges(minimisers.first_window, minimisers.windows), size
        )
        entry_chunks.append(
            to_struct_array(
                fingerprint=minimisers.hash.view(np.int64),
                size=np.full(len(row_indices), size),
                first_window=minimisers.first_window - words.first[row_indices],
                windows=pa.ListArray.from_arrays(
                    lengths_to_offsets(minimisers.windows), window_hashes.view(np.int64)
                ),
            )
        )
    row_indices = np.concatenate(row_chunks)
    order = np.argsort(row_indices, kind="stable")
    return to_list_array(
        row_indices[order], pa.concat_arrays(entry_chunks).take(order), len(words.count)
    )


def _build_item_sets(item_fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return lookup tables from each window to a hash of its item set, and from that hash to its items.

    A document that quotes a prompt shared by many items then joins to them once, not once per window.
    """
    window_items = written(
        item_fingerprints.selectExpr("explode(windows) AS words", "item_id").distinct()
    )
    window_item_sets = written(
        window_items.groupBy("words").agg(
            *to_aliased_columns(item_set="bit_xor(xxhash64(item_id))")
        )
    )
    return window_item_sets, written(
        window_items.join(window_item_sets, "words")
        .select("item_set", "item_id")
        .distinct()
    )


def _merge_document_spans(matched_windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into sorted ``spans`` for each document."""
    window_spec_prefix = (
        "PARTITION BY doc_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    prev_max_end_expr = f"max(end) OVER ({window_spec_prefix} 1 PRECEDING)"
    span_start_expr = f"max(if(reached >= start, NULL, start)) OVER ({window_spec_prefix} CURRENT ROW)"
    return (
        matched_windows.select("*", *to_aliased_columns(reached=prev_max_end_expr))
        .select("doc_key", "end", *to_aliased_columns(start=span_start_expr))
        .groupBy("doc_key", "start")
        .agg(*to_aliased_columns(end="max(end)"))
        .groupBy("doc_key")
        .agg(*to_aliased_columns(spans="sort_array(collect_list(struct(start, end)))"))
    )
