"""Check near-duplicate clusters against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.llm import queries
from courtcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from courtcast.llm.shingles import Shingles, SimilarityBound
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_words,
    random_sentence,
    tokenize_words,
)


def counts(text: str | None) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / max(a.total() + b.total() - intersection, 1)


def brute_force_classes(rows: list[tuple[int, str]]) -> list[tuple[int, int]]:
    shingle_counts = {doc_id: counts(text) for doc_id, text in rows}
    sizes = {doc_id: shingles.total() for doc_id, shingles in shingle_counts.items()}
    labels = {doc_id: doc_id for doc_id in shingle_counts}
    for (a, a_text), (b, b_text) in combinations(rows, 2):
        if labels[a] == labels[b] or min(sizes[a], sizes[b]) < 0.79 * max(
            sizes[a], sizes[b]
        ):
            continue
        if (a_text or "") == (b_text or "") or jaccard(
            shingle_counts[a], shingle_counts[b]
        ) >= 0.8:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return list(labels.items())


def make_near_duplicates(length: int) -> list[str]:
    """Generate variants of one text with random edits, truncation or repetition."""
    words = random_words(length, length)
    variants = [
        apply_random_edits(words, length * edit_pct // 100, edit_pct)
        for edit_pct in (0, 1, 2, 4, 8, 20)
    ]
    variants += [
        words[: length * 4 // 5],
        words + words[:9] * (length // 20),
        words * 2,
    ]
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("length", [12, 150, 6000])
def test_signature_match_rate_approximates_weighted_jaccard(length):
    texts = make_near_duplicates(length)
    signatures = Shingles(pa.array(texts), 5).signatures(4096)
    expected = [jaccard(counts(texts[0]), counts(text)) for text in texts]
    np.testing.assert_allclose(
        (signatures == signatures[0]).mean(axis=1), expected, atol=0.03
    )


def test_similarity_is_exact_and_upper_bound_holds():
    texts = [
        *make_near_duplicates(150),
        *make_near_duplicates(520),
        "a b",
        "A, b!",
        None,
    ]
    a, b = np.triu_indices(len(texts), 1)
    text_array = pa.array(texts)
    shingle_counts = list(map(counts, texts))
    expected = np.array(
        [jaccard(shingle_counts[i], shingle_counts[j]) for i, j in zip(a, b)]
    )
    assert (
        Shingles(text_array.take(a), 5).similarity(Shingles(text_array.take(b), 5))
        == expected
    ).all()
    shingles = Shingles(text_array, 5)
    upper_bound = SimilarityBound(pa.array(shingles.weight), shingles.parities())
    slack = upper_bound.between(a, b) - expected
    assert slack.min() >= 0 and slack[expected > 0.7].max() < 0.05


def test_sample_documents_match_brute_force(spark, data_root):
    sample_dir = data_root / "sf0.01"
    table = pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
    expected = brute_force_classes(list(zip(*table.to_pydict().values())))
    assert_rows(queries.near_duplicates(spark, str(sample_dir)).drop("kept"), expected)


def test_splitting_large_group_into_blocks_preserves_clusters(spark, many_tasks):
    base_words = random_words(150, "root")
    chain = [random_words(200, "chain")]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 4, step))
    variants = [apply_random_edits(base_words, 1 + i % 6, i) for i in range(150)]
    derived_variants = [
        apply_random_edits(words, 3, "partner") for words in variants[2::3]
    ]
    texts = [
        " ".join(words)
        for words in [*variants, *derived_variants, *chain, *[variants[5]] * 100]
    ]
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_size=4)
    )
    assert_rows(clusters_df, brute_force_classes(rows))


def test_handles_edge_case_rows(spark):
    long_doc = random_words(200_000, "long")
    text = random_sentence(40, "text")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS."),
        (6, "two"),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(apply_random_edits(long_doc, 99, 0))),
        (9, " ".join(long_doc[:99_000])),
    ]
    rows += [
        (10, text),
        (10, text),
        (11, text),
        (11, text),
        (None, text),
        (None, "alone"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [1, 1, 3, 4, 4, 6, 7, 7, 9, 10, 10, 10, 10, 10, None]
    assert_rows(
        cluster_near_duplicates(docs_df),
        [(row[0], cluster_id) for row, cluster_id in zip(rows, expected)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 6, 7, 9, 10, None, None)],
    )
