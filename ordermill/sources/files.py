"""File operations not covered by Spark's readers and writers, for any Hadoop file system the session can access."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY, _COPY_DIGITS = "copy-", 8
_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder on HDFS, an object store or local disk. `name` arguments are paths relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every application."""
        return self._system.makeQualified(self._resolve(name)).toString()

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for non-Spark readers."""
        return (
            self._system.makeQualified(self._new_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def matching(self, pattern: str, max_mtime: float = math.inf) -> list[str]:
        """Return the sorted names of glob matches last modified at or before `max_mtime` (Unix seconds)."""
        entries = self._system.globStatus(self._resolve(pattern)) or []
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.getModificationTime() <= max_mtime * 1000
        ]

    def last_matching(self, pattern: str) -> str | None:
        entries = self._system.globStatus(self._resolve(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._system.rename(
            temp_path, self._resolve(name)
        ):
            return True
        self._system.delete(temp_path, False)
        return False

    @contextmanager
    def new_copy(self, name: str) -> Iterator[str]:
        """Yield the next version's path under `name`, and commit it as the `current_copy` if the block succeeds.

        The previous version is not deleted, so it survives a failed write and stays available to active readers.
        """
        next_version = (
            max(
                (
                    int(version_dir[-_COPY_DIGITS:])
                    for version_dir in self._copies(name)
                ),
                default=0,
            )
            + 1
        )
        version_dir = f"{name}/{_COPY}{next_version:0{_COPY_DIGITS}d}"
        yield self.path(version_dir)
        if not self.exists(f"{version_dir}/{_SUCCESS_MARKER}"):
            self.publish_text(f"{version_dir}/{_SUCCESS_MARKER}", "")

    def current_copy(self, name: str) -> str:
        """Return the path of the latest version committed by `new_copy`, or of `name` itself if written externally."""
        version_dirs = self._copies(name)
        for version_dir in reversed(version_dirs):
            if self.exists(f"{version_dir}/{_SUCCESS_MARKER}"):
                return self.path(version_dir)
        if version_dirs:
            raise FileNotFoundError(f"No write of {self.path(name)} has finished.")
        return self.path(name)

    def make_for_application(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return self.path(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it when the block exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._resolve(name), True)

    def _copies(self, name: str) -> list[str]:
        return [
            f"{name}/{version_dir}"
            for version_dir in self.matching(f"{name}/{_COPY}{'[0-9]' * _COPY_DIGITS}")
        ]

    def _resolve(self, name: str):
        return self._new_path(self.path(name))
