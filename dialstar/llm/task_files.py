"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from dialstar.sources.folders import Folder, TemporaryFolder
from dialstar.sources.scratch import shared_folder

_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def create_output_dir(spark: SparkSession, path: str | None) -> str:
    """Return the fully qualified path of an empty output directory.

    Defaults to a temporary directory that exists for the lifetime of the application.
    """
    output_dir = (
        Folder(spark, path) if path else TemporaryFolder(spark, shared_folder(spark))
    )
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty.")
    return output_dir.qualified_path


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success.

    A failed task leaves no visible partial file, and its retry writes the missing output.
    """
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, using mmap on a mounted disk and range reads otherwise."""
    filesystem, path = _resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def memory_map_array(location: str, dtype: str) -> np.ndarray:
    """Load a binary file as a read-only numeric array. Memory-mapped pages are read lazily."""
    with open_file(location) as source:
        return (
            np.frombuffer(source.read_buffer(), dtype)
            if source.size()
            else np.empty(0, dtype)
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )
