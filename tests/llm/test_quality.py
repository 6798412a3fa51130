"""Check signals against SQL, the label model against known accuracies, and verdicts against held-out labels."""

import numpy as np
import pyarrow as pa

from courtcast.llm import queries
from courtcast.llm.quality import (
    BASE_SIGNALS,
    assess_quality,
    fit_label_model,
    compute_text_signals,
)
from tests.compare import assert_rows, assert_same_table
from tests.llm.corpus import make_documents_df, get_executed_plan, run_reference_sql


def test_sample_documents_match_reference_sql_and_labels(spark, data_root):
    sample_dir = data_root / "sf0.01"
    verdicts_df = queries.quality_verdicts(spark, str(sample_dir))
    signals = verdicts_df.drop("kept", "quality").toArrow()
    assert_same_table(signals, run_reference_sql("quality_signals", sample_dir))
    labels_df = queries.read_table(spark, str(sample_dir), "labels")
    labelled_df = (
        verdicts_df.drop("quality").filter("NOT base_failed").join(labels_df, "doc_id")
    )
    kept_counts = dict(
        labelled_df.groupBy("quality").agg({"kept": "count_if"}).collect()
    )
    total_counts = dict(labelled_df.groupBy("quality").count().collect())
    assert (
        kept_counts[1] >= 0.98 * total_counts[1]
        and kept_counts[0] <= 0.05 * total_counts[0]
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.9, 0.8, 0.95, 0.5])
    specificity = np.array([0.9, 0.7, 0.85, 0.6, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.tolist()}), "votes ARRAY<INT>"
    )
    model = fit_label_model(votes_df, 5)
    estimates = [model.good_share, *model.right_if_good, *model.right_if_bad]
    np.testing.assert_allclose(estimates, [0.7, *sensitivity, *specificity], atol=0.02)
    # One accurate rule outweighs two weaker ones, whether its vote is positive or negative.
    cases = ["array(1, 0, -1, 0, -1)", "array(-1, 0, 1, 0, 1)"]
    prob_if_positive, prob_if_negative = (
        spark.range(1).select(*map(model.probability, cases)).first()
    )
    assert prob_if_positive > 0.5 > prob_if_negative


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "a b\x0bc😀\n \n \n#<\n#<\n#<\r": (5, 11, 6, 1, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "a b c d e f - a b c d e f": (13, 13, 0, 0, 12, True),
        "1 2 3 4 5 6 7 8 9 0": (10, 10, 0, 0, 0, False),
        f"{long_text} w7 w8 w9 w10 w11": (
            150_005,
            len(long_text) - 149_999 + 12,
            0,
            0,
            10,
            False,
        ),
    }
    rows = [*enumerate(cases), (3, "x x x x x x"), (None, "")]
    quality_df = assess_quality(make_documents_df(spark, rows))
    expected = [(doc_id, *cases[text]) for doc_id, text in rows]
    assert_rows(quality_df.select("doc_id", *BASE_SIGNALS, "base_failed"), expected)
    assert quality_df.filter("kept IS NULL OR NOT quality BETWEEN 0 AND 1").isEmpty()


def test_signals_use_no_python_udfs_or_shuffles(spark):
    plan = get_executed_plan(
        compute_text_signals(
            spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_empty_input(spark):
    assert assess_quality(make_documents_df(spark, [])).isEmpty()
