"""Direct file I/O from tasks, on storage shared by all executors.

The storage must also be accessible to Arrow: a mounted path, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_path(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so failed or duplicate tasks are safe."""
    filesystem, path = _resolve_path(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_parquet_rows(uri: str) -> list[dict]:
    """Read a small Parquet folder written by Spark. Return an empty list if it doesn't exist."""
    filesystem, path = _resolve_path(uri)
    rows = []
    for file_info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                rows += parquet_file.read(use_threads=False).to_pylist()
    return rows


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or a qualified Hadoop path, which isn't percent-encoded."""
    scheme, _, location = (f"file:{uri}" if uri.startswith("/") else uri).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)
