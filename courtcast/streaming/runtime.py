"""Shared streaming helpers: a file source, namespace sinks and an ``availableNow`` runner."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from courtcast.sources.namespace import BY_SEASON, Namespace
from courtcast.sources.schemas import SCHEMAS, to_ddl


def file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using a base table's schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def foreach_batch_writer(
    stream_df: DataFrame,
    namespace: Namespace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch, storing the checkpoint in the namespace.

    On restart, Spark can replay the last batch under the same ID, so ``process_batch`` must be
    idempotent.
    """

    def process_in_namespace_session(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's session disables adaptive query execution, including skew join
        # handling. A union inherits the session of its first DataFrame, so use one to switch.
        empty_df = namespace.spark.range(0).select()
        process_batch(
            empty_df.unionByName(batch_df, allowMissingColumns=True), batch_id
        )

    checkpoint_dir = namespace.path("checkpoints", name)
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_in_namespace_session)


def maintain_aggregate(
    aggregate_df: DataFrame,
    namespace: Namespace,
    table_name: str,
    key_columns: Sequence[str],
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, writing only the affected season partitions.

    Rows hold totals rather than deltas, so the merge is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        namespace.merge(
            table_name, batch_df, key_columns, batch_id=batch_id, partition_by=BY_SEASON
        )

    return foreach_batch_writer(
        aggregate_df, namespace, table_name, upsert_batch
    ).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
