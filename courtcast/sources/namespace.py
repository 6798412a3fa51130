"""Versioned tables with atomic commits, so that an interrupted job can safely restart.

Each write adds data files in a new directory under the table, followed by a small commit file::

    <root>/<table>/<write>/part=<value>/part-*.parquet
    <root>/<table>/_commits/000001.json

A table consists of the directories listed in its latest commit, one per partition. Uncommitted
writes are invisible to readers, and a job can read a table while writing its next version. Updates
rewrite only the affected partitions. This module never deletes files: ``superseded`` lists the
directories that a retention job can remove. Each table supports only one writer at a time.
"""

import dataclasses
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtcast.functions import quoted, text
from courtcast.session import checkpointed, set_codegen_method_limit, scratch_path
from courtcast.sources.storage import Storage

# Number of buckets for a new table partitioned by hash or by ID range.
BUCKETS_SETTING = "spark.courtcast.tableBuckets"
DEFAULT_BUCKETS = 32
IDS_PER_RUN = 2**16

BY_SEASON = "season"

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "part"
_SINGLE_PARTITION_EXPR = "0"

# Feature tables are mostly floating-point values, which Spark's default codec barely compresses.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclasses.dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``folders`` maps each value of the integer SQL expression ``partition_by`` to a directory.
    ``batch_id`` identifies the last input batch applied to the table. It is committed atomically
    with the data so that a restarted job can skip input it has already applied.
    """

    version: int
    schema: dict
    partition_by: str | None
    folders: Mapping[str, str]
    batch_id: int | None


class Namespace:
    """A collection of versioned tables under ``root``, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        set_codegen_method_limit(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self.storage = Storage(spark, self.root)
        self.storage.make_folder(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in the session's shared directory."""
        return cls(spark, scratch_path(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the namespace root for a table, model or export."""
        return "/".join([self.root, *parts])

    def by_league(self) -> str:
        """Return a partition expression that buckets rows by a hash of the league ID."""
        return self._bucket("xxhash64(league_id)")

    def by_id_run(self, column: str) -> str:
        """Return a partition expression that buckets by ID range, since recent rows change most."""
        return self._bucket(f"{column} DIV {IDS_PER_RUN}")

    def exists(self, name: str) -> bool:
        return self.storage.exists(self._record(name, 1))

    def tables(self) -> list[str]:
        """List the names of all committed tables."""
        return sorted(filter(self.exists, self.storage.names(self.root)))

    def register_views(self) -> None:
        """Register the current snapshot of each committed table as a temporary view."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(quoted(name))

    def register_table(self, name: str, database: str) -> None:
        """Register the table's current snapshot in the Spark catalog, replacing any existing entry.

        The entry points at the existing files. Partitioned tables are first copied into a single
        directory.
        """
        backing_table = name
        if self._require(name).partition_by:
            backing_table = f"{name}_snapshot"
            self.build(backing_table, lambda: self.read(name), made_from=name)
        commit = self._require(backing_table)
        db_uri = self.storage.qualified(self.path("databases", database))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {text(db_uri)}"
        )
        qualified_name = f"{quoted(database)}.{quoted(name)}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        table_uri = self.storage.qualified(
            self.path(backing_table, commit.folders[_SINGLE_PARTITION_EXPR])
        )
        schema = StructType.fromJson(commit.schema)
        self.spark.catalog.createTable(
            qualified_name, table_uri, self.file_format, schema
        )

    def last_commit(self, name: str) -> Commit | None:
        """Return the latest commit, if any, using exponential search to avoid a file listing."""

        def is_missing(version: int) -> bool:
            return not self.storage.exists(self._record(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            Commit(**self.storage.read_json(self._record(name, version)))
            if version
            else None
        )

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Check whether ``batch_id`` is the last committed batch; raise if it is older."""
        commit = self.last_commit(name)
        if commit is None or commit.batch_id is None:
            return False
        if batch_id < commit.batch_id:
            raise ValueError(
                f"table {name!r} is at batch {commit.batch_id}, past {batch_id}"
            )
        return batch_id == commit.batch_id

    def read(
        self, name: str, partition_filter: Callable[[int], bool] = lambda _: True
    ) -> DataFrame:
        """Read a snapshot of the matching partitions. Later writes do not affect the result."""
        commit = self._require(name)
        paths = [
            self.path(name, f)
            for part_id, f in commit.folders.items()
            if partition_filter(int(part_id))
        ]
        schema = StructType.fromJson(commit.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(paths, self.file_format, schema)

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that could contain the keys in ``keys_df``."""
        partitions = _collect_partition_values(
            keys_df, self._require(name).partition_by
        )
        return self.read(name, partitions.__contains__)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the table with ``rows``, replacing its data, schema and partitioning.

        ``gather=False`` skips the shuffle: each task writes a file per partition it has rows for.
        """
        version = commit.version + 1 if (commit := self.last_commit(name)) else 1
        folders = self._write(name, rows, partition_by, gather)
        schema = rows.schema.jsonValue()
        self._commit(name, Commit(version, schema, partition_by, folders, batch_id))

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(name, rows)
        return self.read(name)

    def build(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        force: bool = False,
        made_from: str | None = None,
    ) -> bool:
        """Write ``build_fn()`` unless the table can be reused, and return whether it was written.

        A table is reused if it exists, ``force`` is false, and the upstream table ``made_from`` has
        not changed since the last build.
        """
        upstream_version = self.last_commit(made_from).version if made_from else None
        commit = self.last_commit(name)
        if (
            commit
            and not force
            and (made_from is None or commit.batch_id == upstream_version)
        ):
            return False
        self.replace(name, build_fn(), upstream_version)
        return True

    def append(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append ``rows`` to the table. Equivalent to a ``merge`` with no key."""
        self.merge(name, rows, [], batch_id=batch_id, partition_by=partition_by)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
        partition_by: str | None = None,
        within_cleared: bool = False,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same non-null ``key``.

        Existing rows with a key in ``cleared`` are deleted even if ``rows`` has no replacement.
        Only the affected partitions are read and rewritten. ``partition_by`` must be derived from
        the key, and applies only if the table is not yet partitioned.

        Set ``within_cleared`` only if ``cleared`` contains every key in ``rows``. The rows are then
        written without being checkpointed or shuffled, which is cheaper for wide rows.
        """
        commit = self.last_commit(name)
        if commit is None:
            return self.replace(name, rows, batch_id, partition_by)
        _require_same_columns(name, commit, rows)
        batch_id = commit.batch_id if batch_id is None else batch_id
        if within_cleared:
            changes_df = cleared
        else:
            changes_df = rows = checkpointed(rows)
            if cleared is not None:
                changes_df = rows.select(*key).unionByName(cleared.select(*key))
        affected_parts = _collect_partition_values(
            changes_df.select(*key or "*"), commit.partition_by
        )
        target_df = self.read(name, affected_parts.__contains__)
        unchanged_df = (
            target_df.join(changes_df.select(*key).distinct(), list(key), "anti")
            if key
            else target_df
        )
        rows = unchanged_df.unionByName(rows).select(*map(quoted, target_df.columns))
        if commit.partition_by is None:
            return self.replace(
                name, rows, batch_id, partition_by, gather=not within_cleared
            )
        folders = {
            part_id: f
            for part_id, f in commit.folders.items()
            if int(part_id) not in affected_parts
        }
        folders |= self._write(
            name, rows, commit.partition_by, gather=not within_cleared
        )
        commit_updates = dict(
            version=commit.version + 1, folders=folders, batch_id=batch_id
        )
        self._commit(name, dataclasses.replace(commit, **commit_updates))

    def superseded(self, name: str) -> list[str]:
        """List directories from earlier versions that the current version no longer references."""
        commit = self._require(name)
        commit_paths = (
            self._record(name, version) for version in range(1, commit.version)
        )
        history = map(self.storage.read_json, commit_paths)
        old_folders = {
            folder for entry in history for folder in entry["folders"].values()
        }
        return [
            self.path(name, f) for f in sorted(old_folders - {*commit.folders.values()})
        ]

    def _bucket(self, value: str) -> str:
        return f"pmod({value}, {int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))})"

    def _require(self, name: str) -> Commit:
        if (commit := self.last_commit(name)) is None:
            raise LookupError(f"no table {name!r} in {self.root}")
        return commit

    def _record(self, name: str, version: int) -> str:
        return self.path(name, _COMMITS_DIR, f"{version:06d}.json")

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> dict[str, str]:
        """Write ``rows`` to a new directory and return the relative path of each partition."""
        write_id = uuid.uuid4().hex
        path = self.path(name, write_id)
        options = _WRITE_OPTIONS.get(self.file_format, {})
        if partition_by is None:
            rows.write.save(path, self.file_format, **options)
            return {_SINGLE_PARTITION_EXPR: write_id}
        output_df = rows.selectExpr("*", f"{partition_by} AS {_PARTITION_COLUMN}")
        if gather:
            # Rebalance to write each small partition as one file and split large ones across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.save(path, self.file_format, None, _PARTITION_COLUMN, **options)
        part_dirs = (
            d for d in self.storage.names(path) if d.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            part_dir.partition("=")[2]: f"{write_id}/{part_dir}"
            for part_dir in part_dirs
        }

    def _commit(self, name: str, commit: Commit) -> None:
        self.storage.write_json(
            self._record(name, commit.version), dataclasses.asdict(commit)
        )


def _collect_partition_values(rows: DataFrame, partition_by: str | None) -> set[int]:
    """Collect the distinct partition values to the driver (at most one per season or bucket)."""
    if partition_by is None:
        return {int(_SINGLE_PARTITION_EXPR)}
    return set(rows.selectExpr(f"collect_set({partition_by})").first()[0])


def _require_same_columns(name: str, commit: Commit, rows: DataFrame) -> None:
    schema = StructType.fromJson(commit.schema)
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if expected_dtypes != dict(rows.dtypes):
        raise ValueError(
            f"table {name!r} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
        )
