"""File operations not covered by the DataFrame API, using Spark's configured file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. File names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the directory."""
        return self._root.toUri().toASCIIString()

    @property
    def name(self) -> str:
        """The final component of the directory path."""
        return self._root.getName()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path matching a glob pattern, or None."""
        statuses = self._glob(pattern)
        return self._name(statuses[len(statuses) - 1], pattern) if statuses else None

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another job has written {target_path.toString()}")

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits. Use only for directories created by this run."""
        self._files.deleteOnExit(self._root)

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )
