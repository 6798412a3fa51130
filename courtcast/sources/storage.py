"""Directory listing and small JSON record I/O on any file system accessible to Spark."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names directly under ``directory``, or return ``[]`` if it does not exist."""
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    @contextmanager
    def staging_beside(self, path: str) -> Iterator[str]:
        """Create a hidden staging directory next to ``path`` and delete it on exit."""
        staging_dir = self._hidden_beside(path, "staging")
        self._files.mkdirs(staging_dir)
        try:
            yield staging_dir.toString()
        finally:
            self._files.delete(staging_dir, True)

    def rename_file(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, replacing any existing file.

        If the file system cannot overwrite on rename, the existing file is kept as a hidden backup.
        """
        source_path = self._path(source)
        target_path = self._path(target)
        if self._files.isDirectory(target_path):
            raise IsADirectoryError(target)
        if self._files.rename(source_path, target_path):
            return
        backup_path = self._hidden_beside(target, "earlier")
        if self.exists(target) and self._files.rename(target_path, backup_path):
            if self._files.rename(source_path, target_path):
                return
            self._files.rename(backup_path, target_path)
        raise OSError(f"cannot rename {source} to {target}")

    def read_json(self, path: str) -> dict:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, record: dict) -> None:
        """Atomically write ``record`` to a new JSON file at ``path``."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def _hidden_beside(self, path: str, prefix: str):
        qualified_path = self._files.makeQualified(self._path(path))
        return self._path(qualified_path.getParent(), f".{prefix}-{uuid.uuid4().hex}")
