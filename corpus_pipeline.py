"""Five-stage ``courtcast.llm`` pipeline from raw documents to packed training sequences.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
Each stage processes the full output of the previous stage and never truncates text. Empty input
produces empty output. Until the packing stage, all other columns pass through unchanged, including
their nulls and regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from courtcast.llm.contamination import drop_contaminated
from courtcast.llm.near_duplicates import drop_near_duplicates
from courtcast.llm.packing import pack_documents
from courtcast.llm.queries import read_table, get_tokenizer_path, fit_toxicity_model
from courtcast.llm.secrets import redact_secrets
from courtcast.llm.toxicity import drop_toxic
from courtcast.session import written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags.

    Rows are classified by text only, with null treated as empty. If there are no labels, all rows
    are kept.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts form one group. Identical rows are kept once, and rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Rows are evaluated by text only, so duplicates are all kept or all dropped. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2048 tokens.

    All rows are packed, including duplicates. A null or empty text produces only the
    end-of-document token.
    """
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each to shared storage, and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
