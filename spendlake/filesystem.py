"""Read and write small control files on any storage Spark is configured for (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from spendlake.errors import TargetStateError


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme and independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists.

        This relies on an atomic rename, as on HDFS. On an object store, two concurrent writers may both succeed.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise TargetStateError(f"{self.path}/{name} was created by another writer")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove(name)

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by the caller."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """An append-only log of numbered JSON files, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def latest(self) -> dict[str, Any]:
        """Return the latest entry with its ``version``, or ``{"version": 0}`` if the journal is empty."""
        version = self._folder.count("*.json")
        return (
            json.loads(self._folder.read_text(f"{version:08d}.json"))
            if version
            else {"version": 0}
        )

    def add(self, entry: Mapping[str, Any], after: int | None = None) -> None:
        """Add an entry. With ``after``, fail if another writer has added one since that version."""
        version = (self._folder.count("*.json") if after is None else after) + 1
        self._folder.create_text(
            f"{version:08d}.json", json.dumps({**entry, "version": version})
        )
