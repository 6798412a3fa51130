"""Check that the sparse suffix array finds the same repeated windows as a brute-force search."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from courtcast.llm import queries
from courtcast.llm.passages import PassageDedupConfig, deduplicate_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents_df,
    get_executed_plan,
    random_words,
    random_sentence,
    tokenize_words,
)


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[str]:
        words = tokenize_words(text)
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    doc_ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        for window in get_windows(text):
            doc_ids_by_window[window].add(doc_id)
    result = []
    for doc_id, text in rows:
        word_matches = list(WORD.finditer(text or ""))
        repeated = set()
        removed = set()
        for i, window in enumerate(get_windows(text)):
            if len(doc_ids_by_window[window]) > 1:
                repeated.update(range(i, i + window_size))
                removed.update(
                    range(
                        i, i + window_size * (min(doc_ids_by_window[window]) < doc_id)
                    )
                )
        for start, end in reversed(get_char_spans(removed, word_matches)):
            text = text[:start] + text[end:]
        stats = len(word_matches), len(repeated), bool(repeated)
        result.append(
            (doc_id, *stats, get_char_spans(repeated, word_matches), len(removed), text)
        )
    return sorted(result, key=repr)


def get_char_spans(word_indices: set[int], word_matches: list) -> list[tuple[int, int]]:
    bounds = sorted(word_indices ^ {i + 1 for i in word_indices})
    return [
        (word_matches[a].start(), word_matches[b - 1].end())
        for a, b in zip(bounds[::2], bounds[1::2])
    ]


def collect_sorted_rows(df) -> list[tuple]:
    rows = [(*row[:4], list(map(tuple, row.spans)), *row[5:]) for row in df.collect()]
    return sorted(rows, key=repr)


def test_sample_documents_match_brute_force_and_are_shuffled_once(
    spark, data_root, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(result_df) == brute_force(
        list(zip(*table.to_pydict().values())), 50
    )
    assert "ReusedExchange" in get_executed_plan(result_df)


@pytest.mark.parametrize("head_words, part_size", [(4, 1000), (4, 7), (13, 1)])
def test_extends_matches_using_non_adjacent_suffixes(
    spark, many_tasks, head_words, part_size
):
    """With a two-word vocabulary, adjacent suffixes share a prefix but rarely their left context."""
    rows = [(i * 37 % 101 - 50, " ".join(random_words(i, i, 2))) for i in range(80)]
    rows += [
        (100, "w0 " * 90),
        (101, "w0 " * 13),
        (102, "w0 é1 " * 40),
        (102, rows[70][1]),
    ]
    result_df = deduplicate_passages(
        make_documents_df(spark, rows), PassageDedupConfig(13, head_words, part_size)
    )
    assert collect_sorted_rows(result_df) == brute_force(rows, 13)


def test_handles_edge_case_rows(spark):
    passage = random_sentence(50, "passage")
    short_passage = random_sentence(49, "short")
    intra_doc_passage = random_sentence(60, "own")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{short_passage} x {passage}."),
        (11, f"{intra_doc_passage} {intra_doc_passage}"),
    ]
    rows += [
        (
            12,
            f"{random_sentence(100_000, 0)} 😀 ({passage.replace('w', 'W')}) y {short_passage}",
        )
    ]
    rows += [rows[-2], (None, random_sentence(70, "nameless")), (None, None)]
    assert collect_sorted_rows(
        deduplicate_passages(make_documents_df(spark, rows))
    ) == brute_force(rows, 50)
    assert deduplicate_passages(make_documents_df(spark, [])).isEmpty()
