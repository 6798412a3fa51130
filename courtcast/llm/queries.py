"""Predefined queries. Each takes a session and a directory of Parquet tables and scans them in full."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions import to_aliased_columns, text
from courtcast.llm import (
    contamination,
    extraction,
    licences,
    packing,
    passages,
    quality,
    toxicity,
)
from courtcast.llm.near_duplicates import cluster_near_duplicates
from courtcast.llm.secrets import GENERIC_SECRET_RULES, find_secrets
from courtcast.operators.skew import spread

# DuckDB reference queries for the results that can be expressed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

TOKENIZER_FILE = "byte_bpe_50k.json"

# Hold out 20% of the labels from training so that the toxicity scores can be evaluated.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

_MIN_TASK_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding ``HOLDOUT_CONDITION`` rows."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(f"NOT ({HOLDOUT_CONDITION})"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    clusters = cluster_near_duplicates(
        _read_repartitioned_table(spark, data_dir, "documents")
    )
    return clusters.select("*", *to_aliased_columns(kept="class_id = doc_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap = contamination.compute_benchmark_overlap(
        _read_repartitioned_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_sql = "array_join(sort_array(cast(item_ids AS ARRAY<STRING>)), ',')"
    item_columns = to_aliased_columns(
        n_items="bigint(size(item_ids))", items_sha256=f"sha2({item_ids_sql}, 256)"
    )
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, filter decision and probability of being good."""
    assessed = quality.assess_quality(
        _read_repartitioned_table(spark, data_dir, "documents")
    )
    return assessed.select(
        "doc_id", *quality.BASE_SIGNALS, "base_failed", "kept", "quality"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of generic ones."""

    def format_spans(secrets_sql: str) -> str:
        return f"array_join(transform({secrets_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, s -> s.kind IN ({', '.join(map(text, kinds))}))"

    generic_kinds = [rule.name for rule in GENERIC_SECRET_RULES]
    return find_secrets(_read_repartitioned_table(spark, data_dir, "documents")).select(
        "doc_id",
        *to_aliased_columns(
            **{
                f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))"
                for kind in generic_kinds
            }
        ),
        *to_aliased_columns(
            base_sha256=f"sha2({format_spans(filter_by_kind(*generic_kinds))}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ids' CRC-32."""
    pieces = packing.pack_documents(
        _read_repartitioned_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    checksum = to_aliased_columns(ids_crc32="crc32(ids)")
    return pieces.select(
        "doc_id", "start", "length", *checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = _read_repartitioned_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    prediction_sql = f"int(score >= {toxicity.THRESHOLD}) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_sql
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shared passages of at least 50 words and its deduplicated text."""
    return passages.deduplicate_passages(
        _read_repartitioned_table(spark, data_dir, "documents")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extraction.extract_main_text(
        _read_repartitioned_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_lines"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document and the paragraphs that mention them."""
    docs = _read_repartitioned_table(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.train_licence_model(docs))


def _read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return spread(read_table(spark, data_dir, name), _MIN_TASK_BYTES)
