"""Batch jobs. Each reads stored tables, writes its results, and is safe to rerun if interrupted."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from courtcast.session import run_in_parallel
from courtcast.sources.namespace import Namespace


def write_tables_in_parallel(
    namespace: Namespace, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build and overwrite several independent tables concurrently."""
    run_in_parallel(
        namespace.spark,
        lambda name: namespace.replace(name, builders[name]()),
        builders,
    )
