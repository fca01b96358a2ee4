"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from smeltery.sources.files import HadoopFileSystem


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path``, which must be new or empty, and return its absolute URI."""
    filesystem = HadoopFileSystem(spark, path)
    if filesystem.names(path):
        raise FileExistsError(f"{path} is not empty")
    filesystem.make_folder(path)
    return filesystem.qualified(path)


@contextmanager
def written_whole(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to ``name`` on success.

    A failed task leaves at most a hidden temporary file, and concurrent task attempts do not
    interfere with each other.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_input_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if it is on a locally mounted filesystem."""
    filesystem, path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        # Skip URI parsing: Hadoop does not escape characters that a strict parser rejects.
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
