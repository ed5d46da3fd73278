"""Direct file I/O from tasks, on a file system accessible to both Spark and Arrow."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from streamguard.sinks.folders import AtomicFolder


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Raise `FileExistsError` if it already exists."""
    directory = AtomicFolder(spark, path)
    if directory.exists():
        raise FileExistsError(f"{path} exists already")
    directory.create()
    return directory.qualified()


def open_file(qualified: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(qualified)
    return fs.open_input_file(path)


@contextmanager
def publishing(qualified: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a retried task simply overwrites the output."""
    fs, path = _resolve_filesystem(qualified)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(qualified: str) -> tuple[FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", qualified
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
