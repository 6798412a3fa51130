"""Detect licence notices in documents with a paragraph classifier and verify them against templates.

A multinomial logistic regression over sparse word n-grams classifies each paragraph as a licence
family, ``unknown`` (a grant of some other licence) or ordinary text. It is trained on notices
embedded in paragraphs sampled from the corpus, and its probabilities are calibrated on a holdout
set. A predicted family is accepted only if the paragraph also matches one of that family's
templates; otherwise it falls back to ``unknown``.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from courtcast.llm.arrays import (
    HashIndex,
    distinct_pairs,
    to_list_array,
    to_struct_array,
    find_run_starts,
)
from courtcast.llm.licence_texts import (
    GRANT_SUFFIXES,
    FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LicenceFamily,
)
from courtcast.llm.text import WordBatch, make_text_udf
from courtcast.operators.skew import hash_sample

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# Limits on the corpus paragraphs that are hash-sampled as training examples of ordinary text.
BACKGROUND_PARAGRAPHS = 3000
BACKGROUND_PARAGRAPH_BYTES = 2000
EXAMPLES_PER_FAMILY = 250

_ORDINARY, _UNKNOWN = 0, 1
_NGRAM_SIZES = (1, 2, 3)
_PENALTY = 1e-4
_HOLDOUT_INTERVAL = 5
_OOV_TOKEN = "unlisted"

# A line of this length that does not end a sentence is treated as hard-wrapped, so its paragraph continues.
_WRAPPED_LINE_BYTES = range(50, 101)


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier. Its size depends on the catalogue of families, not on the corpus.

    ``weights`` has one row per n-gram in the sorted ``grams`` and one column per class. Each row of
    ``templates`` holds the n-gram weights of one template, whose class is given by ``template_class``.
    """

    classes: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: np.ndarray
    template_class: np.ndarray


def train_licence_model(
    docs: DataFrame,
    families: Sequence[LicenceFamily] = FAMILIES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Fit and calibrate the classifier. If the corpus is empty, only built-in negative examples are used."""
    texts, labels = zip(
        *_examples(families, _sample_background_paragraphs(docs, background_paragraphs))
    )
    labels, classes = np.array(labels), [
        "",
        UNKNOWN,
        *(family.family for family in families),
    ]
    vocabulary = np.unique(_hash_text_ngrams(list(_iter_vocabulary_texts(families)))[1])
    example_ids, ngram_ids = _match_vocabulary_ngrams(
        *_hash_text_ngrams(texts), vocabulary
    )
    feature_indices = np.split(
        ngram_ids, np.searchsorted(example_ids, np.arange(1, len(texts)))
    )

    holdout_mask = np.arange(len(texts)) % _HOLDOUT_INTERVAL == 0
    training_rows = [
        (float(label), SparseVector(len(vocabulary), indices, np.ones(len(indices))))
        for label, indices, is_holdout in zip(labels, feature_indices, holdout_mask)
        if not is_holdout
    ]
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=_PENALTY,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(
        docs.sparkSession.createDataFrame(
            training_rows, ["label", "features"]
        ).coalesce(1)
    )
    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()

    margins = _compute_margins(example_ids, ngram_ids, weights, len(texts)) + intercepts
    scale, shift = _fit_calibration(margins[holdout_mask], labels[holdout_mask])
    return LicenceModel(
        classes,
        vocabulary,
        scale * weights,
        scale * intercepts + shift,
        *_build_template_weights(families, vocabulary),
    )


def find_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``notices`` in order, and their distinct, sorted ``families``.

    A notice is a paragraph that is more likely than not to grant a licence. Each has ``start`` and
    ``end`` offsets in code points, the ``predicted`` class and its ``probability``, the
    ``similarity`` to that class's closest template, and the final ``family``. Null and empty texts
    have no notices. Every row is scanned in full and independently, regardless of its id.
    """
    classes = pa.array(model.classes)

    def detect_notices(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        word_paragraph_ids = _assign_paragraph_ids(words)
        first_word_indices = find_run_starts(word_paragraph_ids)
        last_word_indices = (
            np.append(first_word_indices, len(word_paragraph_ids))[1:] - 1
        )
        paragraph_ids, ngram_ids = _match_vocabulary_ngrams(
            *_hash_paragraph_ngrams(words, word_paragraph_ids), model.grams
        )
        class_probs = _softmax(
            _compute_margins(
                paragraph_ids, ngram_ids, model.weights, len(first_word_indices)
            )
            + model.intercepts
        )
        notice_indices = np.flatnonzero(class_probs[:, _ORDINARY] < 0.5)
        predicted = _UNKNOWN + class_probs[notice_indices, _UNKNOWN:].argmax(axis=1)
        bounds = np.searchsorted(paragraph_ids, [notice_indices, notice_indices + 1]).T
        similarity = np.array(
            [
                _compute_template_similarity(model, label, ngram_ids[start:end])
                for label, (start, end) in zip(predicted, bounds)
            ]
        )
        probability = class_probs[notice_indices, predicted]
        is_confirmed = (probability >= min_probability) & (similarity >= min_similarity)
        row_indices = words.row[first_word_indices[notice_indices]]
        notices = to_struct_array(
            start=words.texts.code_points(
                row_indices, words.start[first_word_indices[notice_indices]]
            ),
            end=words.texts.code_points(
                row_indices, words.end[last_word_indices[notice_indices]]
            ),
            family=classes.take(np.where(is_confirmed, predicted, _UNKNOWN)),
            predicted=classes.take(predicted),
            probability=probability,
            similarity=similarity,
        )
        return to_list_array(row_indices, notices, len(texts))

    detect_notices_udf = make_text_udf(
        detect_notices,
        """ARRAY<STRUCT<start: BIGINT, end: BIGINT, family: STRING, predicted: STRING,
            probability: DOUBLE, similarity: DOUBLE>>""",
    )
    return docs.select(
        "doc_id", detect_notices_udf("text").alias("notices")
    ).selectExpr(
        "doc_id", "sort_array(array_distinct(notices.family)) AS families", "notices"
    )


def _sample_background_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample corpus paragraphs as negative examples, excluding any that contain licence keywords."""
    sampled_docs = hash_sample(
        docs.select("doc_id", "text"), sample_size, ["doc_id", "text"]
    )
    lines = sampled_docs.selectExpr(
        r"explode(split(make_valid_utf8(text), '\n')) AS line"
    )
    lines = lines.filter(
        f"octet_length(line) BETWEEN 1 AND {BACKGROUND_PARAGRAPH_BYTES}"
    )
    sampled_lines = lines.orderBy(xxhash64("line"), "line").limit(sample_size)
    background_lines = sampled_lines.filter(
        "line NOT RLIKE '(?i)licen[cs]|rights|permi|domain|unauthori| under '"
    )
    return sorted({row.line for row in background_lines.collect()})


def _examples(
    families: Sequence[LicenceFamily], background: list[str]
) -> Iterator[tuple[str, int]]:
    """Yield ``(text, label)`` examples. About half of the notices are embedded in background text."""
    rng = random.Random(0)
    context_texts = background or ["text"]

    def add_context(text: str) -> str:
        prefix, suffix = (
            rng.choice(context_texts) * (rng.random() < 0.3) for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    def add_noise(text: str) -> str:
        """Randomly replace a word with the out-of-vocabulary token, and randomly crop long texts."""
        words = text.split()
        if len(words) > 3 and rng.random() < 0.4:
            replaceable_indices = [i for i, word in enumerate(words) if word != "{}"]
            words[rng.choice(replaceable_indices)] = _OOV_TOKEN
        if len(words) > 16 and "{}" not in words and rng.random() < 0.4:
            words = words[rng.randrange(len(words) - 8) :][: rng.randint(8, 16)]
        return " ".join(words)

    def generate_grant(name: str) -> str:
        return add_noise(rng.choice(GRANT_TEMPLATES)).format(
            name + rng.choice(GRANT_SUFFIXES)
        )

    for label, family in enumerate(families, _UNKNOWN + 1):
        for phrase in rng.choices(
            [*family.names, *family.notices], k=EXAMPLES_PER_FAMILY
        ):
            yield add_context(
                generate_grant(phrase) if phrase in family.names else add_noise(phrase)
            ), label
    vocabulary_words = " ".join(_iter_vocabulary_texts(families)).split()
    for _ in range(2 * EXAMPLES_PER_FAMILY):
        name_suffix = rng.choice(["", "License", "Public License"])
        yield add_context(generate_grant(f"{_OOV_TOKEN} {name_suffix}")), _UNKNOWN
        yield add_context(rng.choice(HARD_NEGATIVES)), _ORDINARY
        # Isolated licence terms do not grant a licence, so use them as negative examples.
        isolated_terms = [
            *rng.sample(vocabulary_words, 3),
            rng.choice(["under the", "of the", ""]),
        ]
        yield add_context(f" {_OOV_TOKEN} ".join(isolated_terms)), _ORDINARY
        yield add_context(rng.choice(vocabulary_words)), _ORDINARY
    yield from ((paragraph, _ORDINARY) for paragraph in background)


def _iter_vocabulary_texts(families: Sequence[LicenceFamily]) -> Iterator[str]:
    """Yield the texts whose n-grams make up the classifier's vocabulary."""
    yield from (
        *HARD_NEGATIVES,
        *(part for template in GRANT_TEMPLATES for part in template.split("{}")),
    )
    for family in families:
        yield from family.notices
        for prefix, name, suffix in product(
            ["under", "the"], family.names, GRANT_SUFFIXES
        ):
            yield f"{prefix} {name}{suffix}"


def _build_template_weights(
    families: Sequence[LicenceFamily], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised n-gram weights and the class label of each template.

    An n-gram's weight is inversely proportional to the number of families that contain it.
    """
    family_texts = [[*family.names, *family.notices] for family in families]
    labels = np.repeat(
        np.arange(len(families)) + _UNKNOWN + 1, list(map(len, family_texts))
    )
    template_ids, ngram_ids = _match_vocabulary_ngrams(
        *_hash_text_ngrams(sum(family_texts, [])), vocabulary
    )
    weights = np.zeros((len(labels), len(vocabulary)), np.float32)
    weights[template_ids, ngram_ids] = (
        1 / np.bincount(distinct_pairs(ngram_ids, labels[template_ids])[0])[ngram_ids]
    )
    return weights / weights.sum(axis=1, keepdims=True), labels


def _compute_template_similarity(
    model: LicenceModel, label: int, ngram_ids: np.ndarray
) -> float:
    """Return the highest weighted coverage of any of the class's templates by the given n-grams."""
    return float(
        model.templates[:, ngram_ids][model.template_class == label]
        .sum(axis=1)
        .max(initial=0)
    )


def _fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search for the margin scale and the ``unknown`` class shift that minimise log loss."""
    unknown_one_hot = np.eye(margins.shape[1])[_UNKNOWN]

    def compute_log_loss(params: tuple[float, float]) -> float:
        class_probs = _softmax(params[0] * margins + params[1] * unknown_one_hot)
        return -np.log(class_probs[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=compute_log_loss
    )
    return scale, shift * unknown_one_hot


def _assign_paragraph_ids(words: WordBatch) -> np.ndarray:
    """Return the zero-based paragraph id of each word."""
    data = words.texts.data
    newline_offsets = np.flatnonzero(data == ord("\n"))
    line_end_bytes = data[
        newline_offsets - 1 - (data[newline_offsets - 1] == ord("\r"))
    ]
    is_wrapped = np.isin(np.diff(newline_offsets, prepend=-1), _WRAPPED_LINE_BYTES)
    is_wrapped &= ~np.isin(line_end_bytes, list(b".!?")) & ~np.isin(
        newline_offsets, words.texts.bounds - 1
    )
    line_ids = np.searchsorted(newline_offsets[~is_wrapped], words.start)
    return np.cumsum(np.diff(line_ids, prepend=line_ids[:1]) > 0)


def _hash_text_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(pa.array(texts))
    return _hash_paragraph_ngrams(words, words.row)


def _hash_paragraph_ngrams(
    words: WordBatch, paragraph_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph id and hash of every n-gram that does not cross a paragraph boundary."""
    id_chunks, hash_chunks = [], []
    for size in _NGRAM_SIZES:
        ngram_hashes = words.grams(size)
        within_paragraph = (
            paragraph_ids[: len(ngram_hashes)] == paragraph_ids[size - 1 :]
        )
        id_chunks.append(paragraph_ids[: len(ngram_hashes)][within_paragraph])
        hash_chunks.append(ngram_hashes[within_paragraph])
    return np.concatenate(id_chunks), np.concatenate(hash_chunks)


def _match_vocabulary_ngrams(
    paragraph_ids: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (paragraph id, n-gram id) pairs for the hashes found in ``vocabulary``."""
    match_indices, ngram_ids = HashIndex(vocabulary).find(hashes)
    return distinct_pairs(paragraph_ids[match_indices], ngram_ids)


def _compute_margins(
    paragraph_ids: np.ndarray,
    ngram_ids: np.ndarray,
    weights: np.ndarray,
    n_paragraphs: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(paragraph_ids, column[ngram_ids], n_paragraphs)
            for column in weights.T
        ]
    )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)
