"""Skew handling for ordered operations on groups that may be too large for one task.

Partial aggregation shrinks a hot group before the shuffle and adaptive query execution splits
skewed joins, but a window or an ordered scan sends a whole group to one task. Order-dependent
operators therefore detect hot keys first and range-partition their rows into slices. Both code
paths produce the same result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from courtcast.session import checkpointed, written

MAX_TASK_ROWS_SETTING = "spark.courtcast.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 2_000_000
MAX_BROADCAST_ROWS = 100_000
MAX_PUSHED_VALUES = 1_000

# Expected number of sampled rows for a group at the hot-key threshold.
SAMPLED_ROWS_AT_LIMIT = 400

# Spark's minimum input size per scan task, and the minimum size that justifies a separate task.
MIN_SCAN_BYTES = 4 * 2**20
MIN_REPARTITION_BYTES = 32 * 2**10

# Lower and upper bounds on the average rows per task in ``estimate_num_tasks``.
MIN_REPARTITION_ROWS = 10_000
MAX_DEALT_ROWS = 400_000


def max_task_rows(rows: DataFrame, row_weight: float = 1) -> int:
    """Return the row count above which a key is hot, weighting each row by ``row_weight``."""
    setting = rows.sparkSession.conf.get(
        MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)
    )
    return math.ceil(int(setting) / row_weight)


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    row_weight: float = 1,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into normal-key and hot-key rows; the latter is ``None`` if no key is hot.

    Every row appears in exactly one output. Group sizes are estimated in one pass over the key
    columns, using ``sized_by`` if given: a DataFrame with the same keys that is cheaper to compute.
    """
    threshold = max_task_rows(rows, row_weight)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / threshold)
    sampled_counts = (
        (sized_by or rows).select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys = sampled_counts.filter(f"count > {threshold * fraction}").drop("count")
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = written(hot_keys)  # Materialize so that both joins use the same sample.
    return rows.join(hot_keys, list(keys), "anti"), rows.join(
        hot_keys, list(keys), "semi"
    )


def with_range_slices(
    rows: DataFrame, order: Sequence[str], row_weight: float = 1
) -> DataFrame:
    """Range-partition by ``order`` into task-sized slices and add the partition id as ``slice``.

    Tied rows can span slices. Both checkpoints are needed to make task retries deterministic: the
    first fixes the tie-breaker ids, the second the sampled range boundaries.
    """
    rows = checkpointed(rows)
    num_slices = max(1, math.ceil(2 * rows.count() / max_task_rows(rows, row_weight)))
    partitioned = rows.withColumn(
        "_row", monotonically_increasing_id()
    ).repartitionByRange(num_slices, *map(asc_nulls_last, [*order, "_row"]))
    return checkpointed(
        partitioned.withColumn("slice", spark_partition_id()).drop("_row")
    )


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_weight: float = 1,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number per group by ``order``, nulls last) and ``group_size``.
    Keys must be non-null. ``row_weight`` and ``sized_by`` are passed to ``split_hot_keys``.
    """
    normal_rows, hot_rows = split_hot_keys(rows, keys, row_weight, sized_by)
    result = normal_rows.selectExpr(
        "*",
        f"{_row_number_expr(keys, order)} AS position",
        f"count(*) OVER (PARTITION BY {', '.join(keys)}) AS group_size",
    )
    if hot_rows is None:
        return result
    return result.unionByName(
        with_sliced_row_numbers(hot_rows, keys, order, row_weight)
    )


def with_sliced_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_weight: float = 1
) -> DataFrame:
    """Hot-key variant of ``with_row_numbers`` that adds slice offsets to per-slice row numbers."""
    rows = with_range_slices(rows, [*keys, *order], row_weight)
    slice_keys = [*keys, "slice"]
    return (
        rows.join(slice_offsets(rows, keys), slice_keys)
        .selectExpr(
            "*", f"rows_before + {_row_number_expr(slice_keys, order)} AS position"
        )
        .drop("slice", "rows_before")
    )


def slice_offsets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows_before`` and ``group_size`` per group and slice from ``with_range_slices``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        rows.groupBy(*keys, "slice")
        .count()
        .selectExpr(
            *keys,
            "slice",
            f"sum(count) OVER ({partition_clause} ORDER BY slice) - count AS rows_before",
            f"sum(count) OVER ({partition_clause}) AS group_size",
        )
    )


def spread(rows: DataFrame, min_task_bytes: int = MIN_REPARTITION_BYTES) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark sizes scan tasks by bytes, so narrow, well-compressed rows end up in only a few tasks.
    An input that is already large enough to saturate the cluster is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    num_tasks = min(parallelism, size_bytes // min_task_bytes)
    return (
        rows.repartition(num_tasks)
        if num_tasks > max(1, size_bytes // MIN_SCAN_BYTES)
        else rows
    )


def estimate_num_tasks(rows: DataFrame, row_count: int) -> int:
    """Estimate the task count for rows that use far more memory than their shuffle size implies."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(row_count / MAX_DEALT_ROWS),
        min(parallelism, row_count // MIN_REPARTITION_ROWS),
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Larger inputs are materialized for a shuffle join instead. This lets Spark split a skewed join,
    which it cannot do if one side comes directly from an aggregation on the join key.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return written(rows)
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def prevent_broadcast_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if there are too many ``rows`` to broadcast.

    Spark decides whether to broadcast by file size. Sorted ids take two bytes per row on disk, but
    over a hundred in the hash table that every join task would need.
    """
    if (
        rows.isStreaming
        or rows.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    ):
        return rows
    return rows.hint("merge")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to a superset of those whose integer ``keys`` occur in ``keys_df``.

    Small key sets are pushed down as a predicate so that the scan can prune partitions and row
    groups. Larger sets use a semi join.
    """
    keys_df = keys_df.select(*keys).dropna().distinct()
    key_rows = keys_df.limit(MAX_PUSHED_VALUES + 1).collect()
    if len(key_rows) > MAX_PUSHED_VALUES:
        return rows.join(keys_df, list(keys), "semi")
    in_lists = [", ".join(map(str, sorted(set(column)))) for column in zip(*key_rows)]
    return rows.filter(
        " AND ".join(f"{key} IN ({in_list})" for key, in_list in zip(keys, in_lists))
        or "false"
    )


def hash_sample(rows: DataFrame, max_rows: int, hash_cols: Sequence[str]) -> DataFrame:
    """Return up to ``max_rows`` rows, choosing those with the smallest hash of ``hash_cols``.

    The sample does not depend on the order or partitioning of the rows.
    """
    if (row_count := rows.count()) <= max_rows:
        return rows
    # Prefilter by hash so that each task does not send a full ``max_rows`` rows to the final merge.
    fraction = min(1.0, (max_rows + 10 * math.sqrt(max_rows) + 50) / row_count)
    row_hash = xxhash64(*hash_cols)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *hash_cols)
        .limit(max_rows)
    )


def _row_number_expr(keys: Sequence[str], order: Sequence[str]) -> str:
    ordering = ", ".join(f"{column} NULLS LAST" for column in order)
    return f"bigint(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering}))"


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
