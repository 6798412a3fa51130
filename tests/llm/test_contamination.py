"""Tests that winnowing finds every match that a brute-force n-gram comparison finds."""

import pytest

from courtcast.llm import queries
from courtcast.llm.contamination import (
    MAX_BROADCAST_BYTES,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.compare import assert_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    get_executed_plan,
    random_words,
    random_sentence,
    run_reference_sql,
    tokenize_words,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id="BIGINT", text="STRING")


def brute_force_contamination(doc_id, text, items) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    boundaries = sorted(hit_positions ^ {i + 1 for i in hit_positions})
    spans = list(zip(boundaries[::2], boundaries[1::2]))
    is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        spans,
        sorted(item_ids - {None}),
        is_contaminated,
    )


def test_sample_documents_match_reference_sql(spark, data_root):
    actual = queries.benchmark_contamination(spark, str(data_root / "sf0.01")).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(
        actual, run_reference_sql("benchmark_contamination", data_root / "sf0.01")
    )


@parametrize_join_strategies
def test_dense_overlaps_short_items_and_edge_cases_match_brute_force(
    spark, many_tasks, limit
):
    lengths = [7, 9, 12, 13, 14, 20, 40, 200, 300]
    items = [
        (i * 7, " ".join(random_words(length, i, 2)))
        for i, length in enumerate(lengths)
    ]
    items += [
        items[3],
        (99, items[3][1]),
        (None, "ONE"),
        (5, "ünï 😀"),
        (6, None),
        (8, "..."),
    ]
    texts = [
        " ".join(random_words(i * 3, f"doc{i}", 2)) for i in range(60)
    ] + EDGE_CASE_TEXTS
    texts.append(
        f"{random_sentence(100_000, 'long')} {items[5][1].replace(' ', ',\n')}"
    )
    rows = [
        *enumerate(texts),
        (50, texts[50]),
        (None, texts[51]),
        (None, None),
        (52, texts[53]),
    ]
    docs = make_documents_df(spark, rows)
    actual = compute_benchmark_overlap(
        docs, make_benchmark_df(spark, items), max_broadcast_bytes=limit
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in actual.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force_contamination(*row, items) for row in rows), key=repr
    )


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    item = random_sentence(13, "item")
    rows = [
        (num_words, f"{item} {random_sentence(num_words - 13, num_words)}")
        for num_words in (13, 260, 261)
    ]
    docs = make_documents_df(spark, [*rows, (0, None)])
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id"), [(0,), (261,)])
    assert (
        "hashpartitioning" not in get_executed_plan(clean_docs)
        and get_executed_plan(clean_docs).count("ArrowEvalPython") == 1
    )


def test_join_strategy_drops_documents_containing_shared_benchmark_prompt(spark):
    prompt = random_sentence(40, "prompt")
    benchmark = make_benchmark_df(
        spark, [(i, f"{prompt} {random_sentence(20, -i)}") for i in range(1, 300)]
    )
    rows = [
        (i, f"{random_sentence(50, i)} {prompt if i % 3 else ''}") for i in range(300)
    ]
    docs = make_documents_df(spark, [*rows, rows[0], (None, None)])
    clean_docs = drop_contaminated(docs, benchmark, max_broadcast_bytes=1000)
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select("doc_id"),
        [(doc_id,) for doc_id in [*range(0, 300, 3), 0, None]],
    )


@parametrize_join_strategies
def test_empty_benchmark_has_no_overlap(spark, limit):
    docs = make_documents_df(spark, [(1, random_sentence(20, 0))])
    actual = compute_benchmark_overlap(
        docs, make_benchmark_df(spark, []), max_broadcast_bytes=limit
    )
    assert_rows(actual, [(1, 20, 0, [], [], False)])


@parametrize_join_strategies
def test_empty_corpus_returns_no_rows(spark, limit):
    benchmark = make_benchmark_df(spark, [(1, random_sentence(20, 0))])
    assert compute_benchmark_overlap(
        make_documents_df(spark, []), benchmark, max_broadcast_bytes=limit
    ).isEmpty()
