"""File system utilities for any storage that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_SYNTAX = re.compile(r"[\\*?{}\[\]]")


class HadoopFileSystem:
    """A wrapper around the Hadoop ``FileSystem`` that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden entry names in ``directory``, or ``[]`` if it is missing."""
        dir_path = self._path(directory)
        if not self._system.exists(dir_path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def last_name(self, directory: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching every name from the JVM."""
        # Unlike listStatus, globStatus returns sorted results.
        statuses = self._system.globStatus(self._path(f"{directory}/[^.]*"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match the glob ``pattern``, escaped for Spark's readers."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [
            _GLOB_SYNTAX.sub(r"\\\g<0>", status.getPath().toString())
            for status in statuses
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Write a small text file using :meth:`create`."""
        self.create(directory, name, text.encode())

    def create(self, directory: str, name: str, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._path(f"{directory}/.{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{directory}/{name} was written by another job")

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def make_application_folder(self, parent_dir: str) -> str:
        """Create a unique directory in ``parent_dir`` that is deleted on application exit."""
        directory = self._make_unique_folder(parent_dir)
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique directory in ``parent_dir`` and delete it when the context exits."""
        directory = self._make_unique_folder(parent_dir)
        try:
            yield directory
        finally:
            self.delete_own(directory)

    def delete_own(self, directory: str) -> None:
        """Recursively delete a directory that the caller named and created in this application."""
        self._system.delete(self._path(directory), True)

    def _make_unique_folder(self, parent_dir: str) -> str:
        directory = self.qualified(f"{parent_dir}/smeltery-{uuid.uuid4().hex}")
        self.make_folder(directory)
        return directory
