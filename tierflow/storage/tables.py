"""Parquet tables with idempotent writes.

Spark replays a micro-batch if a run stops between the write and the checkpoint commit. Each write
is tagged with its batch label, and labels that were already written are skipped.

A table's directory holds its rows (``data``), its schema history (``schema``) and the checkpoint of
the stream that writes to it (``checkpoint``), so a new session can recover it without a persistent
catalog. Each table supports one writer at a time.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.functions.sql import quoted
from tierflow.sources.files import RECURSIVE_READ_OPTIONS
from tierflow.storage import catalog
from tierflow.storage.filesystem import Location
from tierflow.storage.parquet import compact_writer

_BATCH_PREFIX = "batch-"
_SNAPSHOT_SLOTS = ("even", "odd")


def batch_label(batch_id: int) -> str:
    """Return the label for a micro-batch, zero-padded so that labels sort by batch ID."""
    return f"{_BATCH_PREFIX}{batch_id:010d}"


class Table:
    """A named Parquet directory. This base class can serve as a target for Spark's file sink."""

    def __init__(self, spark: SparkSession, database: str, table: str, path: str):
        self.spark = spark
        self.database = database
        self.table = table
        self.name = catalog.table_name(database, table)
        self.folder = Location(spark, path)
        self.data = self.folder / "data"
        self.checkpoint = self.folder / "checkpoint"
        self._schemas = self.folder / "schema"
        self._receipts = self.folder / "receipts"
        self._staging = self.folder / "staging"

    def stored_schema(self) -> StructType | None:
        """Return the schema of the data files, or None if the table was never created."""
        revisions = self._schemas.children()
        return _read_schema(self._schemas / revisions[-1]) if revisions else None

    def own_columns(self) -> list[str]:
        """Return the names of the columns that the table was created with."""
        return self.stored_schema().names

    def create(self, schema: StructType) -> None:
        """Create the database and an empty table if they don't already exist."""
        if self.stored_schema() is None:
            self._record_schema(schema)
        self.recover()

    def recover(self) -> None:
        """Sync the catalog with the table directory, if the table exists in storage."""
        schema = self.stored_schema()
        if schema is not None:
            catalog.create_database(self.spark, self.database)
            self._register(schema)

    def read(self) -> DataFrame:
        """Refresh the table and read it through the catalog."""
        self._refresh()
        return self.spark.table(self.name)

    def stored_rows(self) -> DataFrame | None:
        """Read the table by path, bypassing the catalog. Return None if it was never created."""
        schema = self.stored_schema()
        return (
            None if schema is None else self._files().selectExpr(*self._shown(schema))
        )

    def pin_input(self, source: str, schema: StructType) -> StructType:
        """Return the pinned input schema for ``source``, pinning ``schema`` on the first call."""
        schema_file = self.folder / "inputs" / f"{source}.json"
        if schema_file.exists():
            return _read_schema(schema_file)
        schema_file.write_text(schema.json())
        return schema

    def holds_streamed_batches(self) -> bool:
        """Return whether a stream has written to this table, meaning batch IDs are already used."""
        labels = self._receipts.children() + self.data.children()
        if any(label.startswith(_BATCH_PREFIX) for label in labels):
            return True
        return bool((self.data / "_spark_metadata").children())

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema()).parquet(self.data.uri)

    def _shown(self, schema: StructType) -> list[str]:
        return [quoted(name) for name in schema.names if not name.startswith("_")]

    def _refresh(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        else:
            self.recover()

    def _register(self, schema: StructType) -> None:
        catalog.create_table(self.spark, self.name, self.data.uri, schema)

    def _record_schema(self, schema: StructType) -> None:
        self.data.make_folder()
        (self._schemas / f"{len(self._schemas.children()):06d}.json").write_text(
            schema.json()
        )


class AppendTable(Table):
    """An append-only table with one directory per batch."""

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df`` unless this label has already been written.

        Data is staged and moved into place once complete, so a failed write is never visible and
        downstream streams never list a file that later disappears.
        """
        commit_marker = self._receipts / label
        if not commit_marker.exists():
            staging_dir = self._staging.new_child(label)
            compact_writer(df).parquet(staging_dir.uri)
            commit_marker.write_text(staging_dir.name)
        _finish_move(self._staging / commit_marker.read_text(), self.data / label)
        self._refresh()

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows appended under ``label``."""
        return self.spark.read.schema(self.stored_schema()).parquet(
            (self.data / label).uri
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema()).parquet(
            self.data.uri, **RECURSIVE_READ_OPTIONS
        )

    def _register(self, schema: StructType) -> None:
        catalog.repoint_table(
            self.spark, self.name, self.data.uri, schema, RECURSIVE_READ_OPTIONS
        )


class SnapshotTable(Table):
    """A table fully rewritten by each batch. The catalog switches to the new version atomically.

    Versions alternate between two directories, so the previous version stays available to in-flight
    readers and older ones don't accumulate. Columns prefixed with an underscore are stored for the
    next batch but hidden from the catalog.
    """

    def current(self) -> DataFrame:
        """Read the latest committed version, including hidden columns."""
        return self._files()

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with ``df`` unless the latest version already has this label."""
        latest_version, latest_label = self._newest_version()
        if label != latest_label:
            version_dir = self.data.written_child(
                _SNAPSHOT_SLOTS[(latest_version + 1) % 2], compact_writer(df)
            )
            (version_dir / "_version").write_text(
                json.dumps([latest_version + 1, label])
            )
        self._register(self.stored_schema())

    def holds_streamed_batches(self) -> bool:
        return self._newest_version()[1].startswith(_BATCH_PREFIX)

    def _newest_version(self) -> tuple[int, str]:
        """Return the 1-based number and the label of the latest committed version."""
        version_files = (self.data / slot / "_version" for slot in _SNAPSHOT_SLOTS)
        versions = [
            tuple(json.loads(file.read_text()))
            for file in version_files
            if file.exists()
        ]
        return max(versions, default=(0, ""))

    def _newest(self) -> Location:
        version, _ = self._newest_version()
        return (
            self.data / _SNAPSHOT_SLOTS[version % 2]
            if version
            else self.folder / "empty"
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema()).parquet(self._newest().uri)

    def _record_schema(self, schema: StructType) -> None:
        (self.folder / "empty").make_folder()
        super()._record_schema(schema)

    def _register(self, schema: StructType) -> None:
        visible_schema = StructType(
            [field for field in schema if not field.name.startswith("_")]
        )
        catalog.repoint_table(self.spark, self.name, self._newest().uri, visible_schema)


def _read_schema(file: Location) -> StructType:
    return StructType.fromJson(json.loads(file.read_text()))


def _finish_move(source: Location, target: Location) -> None:
    """Move a directory, resuming a partial move if needed, as object stores move file by file."""
    if not target.exists():
        source.move_to(target)
    for name in source.children():
        if not (target / name).exists():
            (source / name).move_to(target / name)
