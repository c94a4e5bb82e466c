"""File I/O from inside Spark tasks, for formats that have no Spark data source."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from campustally.sources.folders import Folder

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, which must not exist yet, and return its URI for tasks to use."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.create()
    return folder.address


def open_file(address: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    Readers never see partial output from a failed task, and a retried task overwrites its file.
    """
    file_system, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, host, path = re.fullmatch(r"([^:/]+):(?://([^/]*))?(/.*)", address).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )
