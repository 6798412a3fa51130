"""Helpers for comparing Spark results with DuckDB query results or explicit expected rows."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.schemas import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each base table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET threads = 2")
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def run_queries(
    spark: SparkSession, data_dir: str, queries: Mapping[str, Callable]
) -> dict[str, Future]:
    """Return a future holding each query's Arrow table or exception.

    Queries run concurrently because small ones spend most of their time waiting.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            err_msg=f"column {name}",
        )


def assert_same_frame(
    actual: DataFrame, expected: DataFrame, tolerance: float = 1e-9
) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow(), tolerance)


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring row order."""

    def sort_key(row: tuple) -> list:
        exact_values = [(v is None, v) for v in row if not isinstance(v, float)]
        return [repr(exact_values), [round(v, 6) for v in row if isinstance(v, float)]]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=0, abs_tol=tolerance)
        return a == b

    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows), f"{actual_rows} != {expected_rows}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
