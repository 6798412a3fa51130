"""Apply a function to each sorted group, for logic that window functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.sources.schemas import to_ddl

OUTPUT_BATCH_ROWS = 10_000

# Scans stream their rows and the hot-key fallback takes many passes, so allow larger groups.
SCANNED_ROW_WEIGHT = 0.1


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_types: Mapping[str, str],
) -> DataFrame:
    """Stream each group's ``value_cols`` through ``func``; return the keys and the yielded rows.

    Spark shuffles by ``keys`` and sorts by ``order_cols``, spilling as needed. Each group is then
    processed one Arrow batch at a time, so unlike with ``applyInPandas``, it never has to fit in
    memory. Key and value columns must be numeric and non-null.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(to_ddl(output_types))]
    )
    arrow_schema = to_arrow_schema(schema)
    key_count = len(keys)

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, Iterator[tuple]]]:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        group_sizes = np.bincount(
            compute_group_ids(batch.select(range(key_count)), keys)
        )
        for start, end in pairwise([0, *np.cumsum(group_sizes).tolist()]):
            key = tuple(column[start].item() for column in columns[:key_count])
            yield key, zip(
                *(column[start:end].tolist() for column in columns[key_count:])
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            key + row
            for key, group in groupby(
                chain.from_iterable(map(split_by_key, batches)), itemgetter(0)
            )
            for row in func(chain.from_iterable(map(itemgetter(1), group)))
        )
        for chunk in batched(results, OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    return sorted_df.selectExpr(*keys, *value_cols).mapInArrow(scan_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[list]],
    output_schema: StructType,
) -> DataFrame:
    """Call ``func`` with batches of complete, sorted groups and each row's group id.

    ``func`` yields lists of columns matching ``output_schema``. Processing many small groups per
    call avoids the per-group overhead of ``applyInArrow``. The caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            for columns in func(batch, compute_group_ids(batch, keys)):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_cols)
        .mapInArrow(map_partition, output_schema)
    )


def compute_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based id to each run of equal keys. Keys must be numeric and non-null."""
    key_changed = np.zeros(batch.num_rows, bool)
    for key in keys:
        values = batch[key].to_numpy()
        key_changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(key_changed)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_ids = compute_group_ids(batch, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
