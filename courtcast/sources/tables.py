"""Readers for job input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.sources.schemas import SCHEMAS, to_ddl
from courtcast.sources.storage import Storage


class Tables(Protocol):
    """Interface for reading tables by name, implemented by ``ParquetFolder`` and ``Namespace``."""

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only folder with one ``<name>.parquet`` file or directory per base table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return Storage(self.spark, self.path(name)).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple base tables from a Parquet directory."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one base table from a Parquet directory."""
    return ParquetFolder(spark, data_dir).read(name)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from driver records (e.g. one per file or trial). Missing keys are null."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
