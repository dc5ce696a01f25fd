"""An append-only table that supports new columns and type widening without rewriting old files."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tierflow.functions.names import check_name_collisions
from tierflow.functions.sql import literal, quoted
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.schemas import build_cast_expr, wider_type
from tierflow.sources.files import RECURSIVE_READ_OPTIONS, Reader
from tierflow.storage import catalog
from tierflow.storage.tables import AppendTable

_PARENT_COLUMN_KEY = "continues"
_BATCH_LABEL = "element_at(split(_metadata.file_path, '/'), -2)"


class EvolvingTable(AppendTable):
    """A table whose schema evolves to fit the appended data.

    A new column reads as null in older files. Parquet can't read stored integers as strings, so
    widening a column's type adds a new physical column. From then on the table name refers to a
    view that coalesces the physical columns, and the files are registered as ``<name>_stored``.
    The view also filters out withdrawn (soft-deleted) loads.
    """

    def schema(self) -> StructType:
        """Return the logical schema exposed to readers, which is empty until the table exists."""
        column_versions = _storage_columns(self.stored_schema() or StructType())
        return StructType(
            [
                StructField(name, versions[-1].dataType)
                for name, versions in column_versions.items()
            ]
        )

    def append(self, label: str, df: DataFrame) -> None:
        """Append rows exactly once, evolving the stored schema first if needed."""
        stored_schema = self.stored_schema() or StructType()
        evolved_schema = _evolve_schema(stored_schema, df.schema)
        if len(evolved_schema) > len(stored_schema):
            self._record_schema(evolved_schema)
            self.recover()
        column_versions = _storage_columns(evolved_schema)
        select_exprs = []
        for field in df.schema:
            target_field = column_versions[field.name][-1]
            select_exprs.append(
                f"{build_cast_expr(field, target_field.dataType)} AS {quoted(target_field.name)}"
            )
        super().append(label, df.selectExpr(*select_exprs))
        self.spark.catalog.refreshTable(self._files_name(evolved_schema))

    def scan(self, reader: Reader) -> DataFrame:
        """Read the table with a batch reader, or with a stream reader to include later appends.

        Reads by path, so it works while the writer is registering new columns. An externally
        managed table is read by name instead.
        """
        stored_schema = self.stored_schema()
        if stored_schema is None:
            return reader.table(self.name)
        stored_df = (
            reader.schema(stored_schema)
            .options(**RECURSIVE_READ_OPTIONS)
            .parquet(self.data.uri)
        )
        return stored_df.filter(self._not_withdrawn()).selectExpr(
            *_build_unified_columns(stored_schema)
        )

    def batches_loaded_on(self, load_date: date) -> list[str]:
        """Return the labels of the batches that still have visible rows for ``load_date``."""
        if self.stored_schema() is None:
            return []
        loaded_df = self._files().filter(
            f"{LOAD_DATE} = DATE'{load_date}' AND {self._not_withdrawn()}"
        )
        return [
            label
            for (label,) in loaded_df.selectExpr(_BATCH_LABEL).distinct().collect()
        ]

    def withdraw(self, load_date: date, labels: Sequence[str]) -> None:
        """Soft-delete the rows for ``load_date`` in the given batches.

        Data files are not modified, so downstream streams don't reprocess the remaining rows.
        """
        if labels:
            tombstone_dir = self.folder / "withdrawn"
            tombstone = json.dumps({"day": load_date.isoformat(), "labels": labels})
            (tombstone_dir / f"{len(tombstone_dir.children()):06d}.json").write_text(
                tombstone
            )
        self.recover()

    def _not_withdrawn(self) -> str:
        tombstone_dir = self.folder / "withdrawn"
        predicates = ["true"]
        for name in tombstone_dir.children():
            tombstone = json.loads((tombstone_dir / name).read_text())
            batch_filter = (
                f"{_BATCH_LABEL} IN ({', '.join(map(literal, tombstone['labels']))})"
            )
            predicates.append(
                f"NOT ({LOAD_DATE} = DATE'{tombstone['day']}' AND {batch_filter})"
            )
        return " AND ".join(predicates)

    def _files_name(self, stored_schema: StructType) -> str:
        has_widened_columns = any(
            _PARENT_COLUMN_KEY in field.metadata for field in stored_schema
        )
        if has_widened_columns or (self.folder / "withdrawn").exists():
            return catalog.table_name(self.database, f"{self.table}_stored")
        return self.name

    def _register(self, schema: StructType) -> None:
        backing_table = self._files_name(schema)
        catalog.repoint_table(
            self.spark, backing_table, self.data.uri, schema, RECURSIVE_READ_OPTIONS
        )
        if backing_table != self.name:
            select_list = ", ".join(_build_unified_columns(schema))
            query = f"SELECT {select_list} FROM {backing_table} WHERE {self._not_withdrawn()}"
            catalog.replace_view(self.spark, self.name, query)


def _storage_columns(stored_schema: StructType) -> dict[str, list[StructField]]:
    """Map each logical column name to its physical columns, oldest first."""
    column_versions: dict[str, list[StructField]] = {}
    for field in stored_schema:
        column_versions.setdefault(
            field.metadata.get(_PARENT_COLUMN_KEY, field.name), []
        ).append(field)
    return column_versions


def _evolve_schema(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    column_versions = _storage_columns(stored_schema)
    evolved_schema = StructType(list(stored_schema))
    for field in incoming_schema:
        versions = column_versions.get(field.name)
        if versions is None:
            evolved_schema.add(field.name, field.dataType)
            continue
        widened_type = wider_type(versions[-1].dataType, field.dataType)
        if widened_type.simpleString() != versions[-1].dataType.simpleString():
            name = f"{field.name}__{len(versions) + 1}"
            evolved_schema.add(
                name, widened_type, metadata={_PARENT_COLUMN_KEY: field.name}
            )
    check_name_collisions(evolved_schema.names)
    return evolved_schema


def _build_unified_columns(stored_schema: StructType) -> list[str]:
    select_exprs = []
    for name, versions in _storage_columns(stored_schema).items():
        casts = ", ".join(
            build_cast_expr(field, versions[-1].dataType) for field in versions
        )
        select_exprs.append(
            f"coalesce({casts}) AS {quoted(name)}" if len(versions) > 1 else casts
        )
    return select_exprs
