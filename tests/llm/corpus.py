"""Synthetic texts and tables for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtcast.llm.queries import SQL_FOLDER
from courtcast.sources.tables import records_to_dataframe

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """a b bucket class_id content count cut digest doc head high kept length lines low
    message n_hit n_words offset overlap owner page place position quality score secrets spans start
    task template toxic votes words""".split()
)

EDGE_CASE_TEXTS = [None, "", " \n\t", "?!", "one", "Ünï 😀 çödé x y", "a\x00b\r\nc"]


def tokenize_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in WORD.findall(text or "")]


def random_words(num_words: int, seed: object, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    prefixes = ["w", "é", "longerthansixteenbytes"]
    return [
        f"{prefixes[i % 3]}{i}" for i in rng.choices(range(vocab_size), k=num_words)
    ]


def random_sentence(num_words: int, seed: object) -> str:
    return " ".join(random_words(num_words, seed))


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    edited_words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited_words[i] = f"edit{rng.randrange(10**9)}"
    return edited_words


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns from ``CONFLICTING_COLUMN_NAMES``."""
    df = records_to_dataframe(spark, (dict(zip(columns, row)) for row in rows), columns)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    ]
    return df.select("*", *extra_columns).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="BIGINT", text="STRING")


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in "documents", "benchmark":
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return pa.table(connection.sql((SQL_FOLDER / f"{query_name}.sql").read_text()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
