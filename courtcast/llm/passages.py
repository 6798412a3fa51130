"""Cross-document passage deduplication with a sparse suffix array.

1. Sample only the suffixes that start at a minimiser. Identical word windows select the same
   minimiser, so every copy of a repeated window has a sampled suffix at the same offset.
2. Treat each suffix's minimiser as its prefix (``head``). A suffix whose prefix is in no other
   document cannot match, so it is dropped before its words are shuffled.
3. Sort the remaining suffixes in Spark. Compare adjacent suffixes to find how far each match
   extends to the right, then extend the matching suffixes to the left one word at a time.

Suffixes with a very common prefix are sorted in several partitions. Each partition's first
occurrences of a window are compared in salted groups, and each group's first occurrences are then
compared globally, so partitioning does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.functions import to_aliased_columns
from courtcast.llm.arrays import (
    HashIndex,
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    merge_spans,
    mix_hash,
    to_struct_array,
    find_run_starts,
)
from courtcast.llm.text import Minimisers, WordBatch, iter_text_slices, make_text_udf
from courtcast.operators.scans import map_groups
from courtcast.session import written

# One suffix row represents all ``positions`` in a text that have the same surrounding words.
_SUFFIXES_SCHEMA = """owner BIGINT, text_hash INT, positions ARRAY<INT>, part BIGINT, split BOOLEAN,
    words BINARY"""

# A match spans from ``before`` words before a suffix's start to ``after`` words after it.
# ``passage`` is set for a single window that may also occur in another partition.
_MATCHES_SCHEMA = """owner BIGINT, text_hash INT, positions ARRAY<INT>, before INT, after INT,
    repeated BOOLEAN, is_copy BOOLEAN, passage BIGINT"""

_RESULT_SCHEMA = """STRUCT<n_words: BIGINT, n_repeated_words: BIGINT, n_removed_words: BIGINT,
    spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text: BINARY>"""


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication options. A passage is at least ``min_words`` consecutive words.

    The other two options affect only performance. A larger ``head_words`` samples more suffixes
    but sorts fewer. ``part_size`` is the number of documents with one prefix sorted together.
    """

    min_words: int = 50
    head_words: int = 16
    part_size: int = 1024

    def __post_init__(self):
        if not 0 < self.head_words <= self.min_words:
            raise ValueError("head_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede the minimiser in a window."""
        return self.min_words - self.head_words

    def minimisers(self, words: WordBatch) -> Minimisers:
        return words.minimisers(self.head_words, self.min_words)


def deduplicate_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages shared across documents from all but the document with the lowest id.

    For each row, returns ``doc_id``, ``n_words``, ``n_repeated_words`` (words in shared passages),
    ``has_repeats``, the passage ``spans`` in code points, ``n_removed_words`` and the remaining
    ``text``.

    Null text has no words and stays null. Rows with the same id count as one document, and passages
    repeated only within a document are kept. A row with a null id is keyed by a hash of its text.
    """
    # Both joins below use the same columns and join key, so the texts are shuffled only once.
    texts = docs.selectExpr(
        "doc_id", "text", "coalesce(bigint(doc_id), xxhash64(text)) AS owner"
    )
    suffixes = _build_suffixes(
        texts.join(_find_shared_prefixes(texts, config), "owner"), config
    )
    matches = map_groups(
        suffixes,
        ["part"],
        ["words"],
        lambda batch, partition_ids: _find_suffix_matches(batch, partition_ids, config),
        StructType.fromDDL(_MATCHES_SCHEMA),
    )
    text_spans = expr("filter(spans, span -> span.text_hash = text_hash)")
    texts_with_spans = texts.join(
        _collect_spans_by_owner(matches, config), "owner", "left"
    ).selectExpr(
        "*",
        "explode(array(hash(text))) AS text_hash",  # A generator is evaluated per row, not per span.
    )
    dedup_result = make_text_udf(_remove_duplicate_spans, _RESULT_SCHEMA)(
        "text", text_spans
    )
    return texts_with_spans.select(
        "doc_id", "text", dedup_result.alias("cut")
    ).selectExpr(
        "doc_id",
        "cut.n_words",
        "cut.n_repeated_words",
        "cut.n_repeated_words > 0 AS has_repeats",
        "cut.spans",
        "cut.n_removed_words",
        "if(text IS NULL, NULL, string(cut.text)) AS text",
    )


def _find_shared_prefixes(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each owner's prefixes (``heads``) shared with other texts, with partition counts."""

    def get_distinct_prefixes(column: pa.Array) -> pa.Array:
        words = WordBatch(column)
        minimisers = config.minimisers(words)
        row = words.row[minimisers.position]
        first_idx = np.sort(
            np.unique(mix_hash(minimisers.hash, row), return_index=True)[1]
        )
        return to_list_array(
            row[first_idx], minimisers.hash[first_idx].view(np.int64), len(column)
        )

    prefixes_col = make_text_udf(get_distinct_prefixes, "ARRAY<BIGINT>")("text")
    prefixes = written(texts.select("owner", prefixes_col.alias("heads")))
    prefixes = prefixes.selectExpr("owner", "explode(heads) AS head")
    shared_prefixes = prefixes.groupBy("head").count().where("count > 1")
    shared_prefixes = written(
        shared_prefixes.selectExpr(
            "head", f"int(ceil(count / {config.part_size})) AS parts"
        )
    )
    by_owner = prefixes.join(shared_prefixes, "head").groupBy("owner")
    return by_owner.agg(*to_aliased_columns(heads="collect_list(struct(head, parts))"))


def _build_suffixes(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the suffixes that start with a shared prefix.

    ``words`` holds a 32-bit hash of each word in the suffix, followed by the preceding words in
    reverse order. Positions outside the windows that selected the suffix are set to 0.
    """
    schema = StructType.fromDDL(_SUFFIXES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    window_size = config.min_words
    lookback = config.reach

    def sample_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(batch["text"])
        shared_prefixes = batch["heads"].flatten()
        prefixes, first_idx = np.unique(
            shared_prefixes.field("head").to_numpy().view(np.uint64), return_index=True
        )
        minimisers = config.minimisers(words)
        match_idx, prefix_idx = HashIndex(prefixes).find(minimisers.hash)
        minimisers = minimisers.take(match_idx)
        n_partitions = shared_prefixes.field("parts").to_numpy()[first_idx][prefix_idx]

        row = words.row[minimisers.position]
        window_hashes = words.grams(window_size)
        context_hashes = mix_hash(
            window_hashes[minimisers.first_window], row << 32 | minimisers.windows
        )
        context_hashes += window_hashes[
            minimisers.first_window + minimisers.windows - 1
        ]
        order = np.argsort(context_hashes)
        run_starts = find_run_starts(context_hashes[order])
        positions = (minimisers.position - words.first[row])[order]
        positions = pa.ListArray.from_arrays(
            np.append(run_starts, len(order)), positions
        )
        minimisers = minimisers.take(order[run_starts])
        row = row[order[run_starts]]
        n_partitions = n_partitions[order[run_starts]]

        word_hashes = np.pad(
            words.hash.astype(np.uint32).clip(min=1), (lookback, window_size)
        )
        context = sliding_window_view(word_hashes, lookback + window_size)[
            minimisers.position
        ]
        offsets = (minimisers.position - minimisers.first_window)[:, None] + np.arange(
            -lookback, window_size
        )
        context[
            (offsets < 0) | (offsets >= (minimisers.windows - 1 + window_size)[:, None])
        ] = 0
        context = np.hstack([context[:, lookback:], context[:, :lookback][:, ::-1]])

        owner = batch["owner"].to_numpy()[row]
        partition_keys = mix_hash(
            minimisers.hash,
            mix_hash(owner.view(np.uint64)) % n_partitions.astype(np.uint64),
        )
        columns = [
            owner,
            batch["text_hash"].take(row),
            positions,
            partition_keys.view(np.int64),
            n_partitions > 1,
        ]
        columns.append(
            to_binary_array(context, np.arange(len(row) + 1) * (lookback + window_size))
        )
        return pa.record_batch(columns, schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_suffixes(batch[rows])
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        )

    return texts.selectExpr("*", "hash(text) AS text_hash").mapInArrow(
        process_batches, schema
    )


def _find_suffix_matches(
    suffixes: pa.RecordBatch, partition_ids: np.ndarray, config: PassageDedupConfig
) -> Iterator[list]:
    """Extend sorted suffixes to find word windows shared by multiple owners."""
    window_size = config.min_words
    n_suffixes = len(suffixes)
    words = flatten_binary_array(suffixes["words"], np.uint32)[0].reshape(
        n_suffixes, -1
    )
    right = words[:, :window_size]
    left = words[:, window_size:]
    owner = suffixes["owner"].to_numpy()
    is_split = suffixes["split"].to_numpy(zero_copy_only=False)

    # Longest common prefix (LCP) of each suffix and its predecessor, in words.
    lcp = np.zeros(n_suffixes, np.int64)
    lcp[1:] = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    lcp[find_run_starts(partition_ids)] = 0

    def build_match_columns(
        idx: np.ndarray, before, after, is_repeated, is_copy, passage_hash=None
    ) -> list:
        keys = [
            suffixes[name].take(idx) for name in ("owner", "text_hash", "positions")
        ]
        values = [
            np.broadcast_to(v, len(idx)).copy()
            for v in (before, after, is_repeated, is_copy)
        ]
        return [
            *keys,
            *values,
            pa.nulls(len(idx)) if passage_hash is None else passage_hash.view(np.int64),
        ]

    owner_order = np.argsort(owner, kind="stable")
    max_before = np.count_nonzero(left, axis=1)[owner_order]
    min_before = window_size - np.count_nonzero(right, axis=1)[owner_order]
    left_hash = np.zeros(n_suffixes, np.uint64)
    extent_before, extent_after = np.zeros(
        (2, 2, n_suffixes), np.int32
    )  # Indexed by [is_copy, suffix].
    for before in range(config.reach + 1):
        after = window_size - before
        if before:
            left_hash = mix_hash(left_hash + left[:, before - 1], 1)
        idx = owner_order[(min_before <= before) & (before <= max_before)]
        window_keys = mix_hash(left_hash[idx], np.cumsum(lcp < after)[idx])
        _, first_idx, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_copy = owner[idx] != owner[idx[first_idx]][group_ids]
        is_repeated = np.bincount(group_ids, is_copy)[group_ids] > 0
        is_unresolved = is_split[idx] & ~is_copy
        if is_unresolved.any():
            unresolved_idx = idx[is_unresolved]
            right_hash = mix_hash(
                right[unresolved_idx, :after].astype(np.uint64), np.arange(after)
            ).sum(axis=1)
            passage_hash = left_hash[unresolved_idx] + right_hash
            yield build_match_columns(
                unresolved_idx,
                before,
                after,
                is_repeated[is_unresolved],
                False,
                passage_hash,
            )
        match_idx = (
            is_copy[is_repeated & ~is_unresolved].astype(np.intp),
            idx[is_repeated & ~is_unresolved],
        )
        extent_before[match_idx] = before
        extent_after[match_idx] = np.maximum(extent_after[match_idx], after)
    is_copy, idx = match_idx = np.nonzero(extent_after)
    yield build_match_columns(
        idx, extent_before[match_idx], extent_after[match_idx], True, is_copy > 0
    )


def _collect_spans_by_owner(
    matches: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Resolve duplicate windows across partitions and collect each owner's word ``spans``."""
    resolved = _resolve_passage_duplicates(
        _resolve_passage_duplicates(matches, config.part_size), 1
    )
    spans = resolved.where("repeated").selectExpr(
        "owner",
        """transform(positions, position -> struct(text_hash, position - before AS start,
            position + after AS end, is_copy)) AS spans""",
    )
    return spans.groupBy("owner").agg(
        *to_aliased_columns(spans="flatten(collect_list(spans))")
    )


def _resolve_passage_duplicates(matches: DataFrame, n_salts: int) -> DataFrame:
    """Flag ``passage`` duplicates in ``n_salts`` groups, leaving each group's lowest owner unresolved."""
    window_sql = f"OVER (PARTITION BY coalesce(passage, xxhash64(owner)), pmod(hash(owner), {n_salts}))"
    with_owner_range = matches.select(
        "*",
        *to_aliased_columns(
            lowest=f"min(owner) {window_sql}", highest=f"max(owner) {window_sql}"
        ),
    )
    updated_columns = {
        "repeated": expr("repeated OR lowest < highest"),
        "is_copy": expr("is_copy OR owner > lowest"),
        "passage": expr("if(owner = lowest, passage, NULL)"),
    }
    return with_owner_range.withColumns(updated_columns).drop("lowest", "highest")


def _remove_duplicate_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    flat_spans = spans.flatten()
    row = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        flat_spans.field(name).to_numpy() + words.first[row]
        for name in ("start", "end")
    )
    is_copy = flat_spans.field("is_copy").to_numpy(zero_copy_only=False)
    removed_row, removed_start, removed_end = merge_spans(
        row[is_copy], start[is_copy], end[is_copy]
    )
    row, start, end = merge_spans(row, start, end)
    repeated_spans = to_struct_array(
        start=words.texts.code_points(row, words.start[start]),
        end=words.texts.code_points(row, words.end[end - 1]),
    )
    return to_struct_array(
        n_words=words.count,
        n_repeated_words=np.bincount(row, end - start, len(texts)),
        n_removed_words=np.bincount(
            removed_row, removed_end - removed_start, len(texts)
        ),
        spans=to_list_array(row, repeated_spans, len(texts)),
        text=words.texts.replaced(
            words.start[removed_start], words.end[removed_end - 1]
        ),
    )
