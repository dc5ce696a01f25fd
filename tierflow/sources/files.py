"""Utilities shared by the file format readers."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tierflow.operators.audit_columns import SOURCE_FILE

Reader = DataFrameReader | DataStreamReader

# Read subfolders recursively, with partition discovery disabled.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def percent_decode(path_expr: str) -> str:
    """Build SQL that percent-decodes a path without converting plus signs to spaces."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"


SOURCE_FILE_EXPR = f"{percent_decode('_metadata.file_path')} AS {SOURCE_FILE}"


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def stream_file_names(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file without reading its contents."""
    file_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**RECURSIVE_READ_OPTIONS)
    )
    return file_reader.load(folder).select("path")
