"""Feed definitions, which hold all the configuration for the bronze and silver jobs."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import StructType

from tierflow.operators.cleaning import STRICT, CleaningRules
from tierflow.operators.schemas import as_schema
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.json_files import JsonFormat


class LoadDatePolicy(Enum):
    """Which load date orders the versions of a key. Takes precedence over ``Feed.order_by``."""

    FIRST_LOAD = "first_load"
    """Use a version's first load date. A redelivered version is ignored: A, B, A resolves to B."""

    EACH_LOAD = "each_load"
    """Use the date of each load. A redelivered version is reapplied: A, B, A resolves to A."""

    NONE = "none"
    """Ignore load dates."""


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting and processing a file source.

    Attributes:
        name: Identifies the feed in commands and reports.
        format: Source file format.
        folder: Folder under the source path and in each tier. Defaults to ``name``.
        table: Table name after the ``bronze_`` or ``silver_`` prefix. Defaults to ``name``.
        schema: Columns with fixed types, which are also the silver columns. Inferred if omitted.
        evolve: Whether bronze accepts columns outside the schema. If not, nothing is inferred. CSV
            fields outside a declared schema are read as strings to preserve leading zeros in codes.
        pinned: Type overrides for other columns, matched by name whenever a file contains them.
        trace_files: Whether bronze rows record their source file and batch.
        cleaning: Cleaning rules for silver.
        keys: If given, silver keeps one row per key. Otherwise it keeps every distinct row.
        dating: How load dates order the versions of a key.
        order_by: Columns that order versions after the load date. The remaining columns break ties.
            With neither ``dating`` nor ``order_by``, the latest batch takes precedence, and a batch
            with two versions of a key is rejected. If the files lack one of these columns, versions
            that tie without it are also rejected.
        partition_by: Silver partition columns, so that a partition can be read on its own.
    """

    name: str
    format: CsvFormat | JsonFormat
    folder: str | None = None
    table: str | None = None
    schema: StructType | str | None = None
    evolve: bool = True
    pinned: StructType | str | None = None
    trace_files: bool = False
    cleaning: CleaningRules = STRICT
    keys: tuple[str, ...] = ()
    dating: LoadDatePolicy = LoadDatePolicy.FIRST_LOAD
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.evolve and not self.schema:
            raise ValueError(f"Feed {self.name} infers nothing, so it needs a schema")

    @property
    def folder_name(self) -> str:
        return self.folder or self.name

    def table_in(self, tier: str) -> str:
        return f"{tier}_{self.table or self.name}"

    def declared_schema(self) -> StructType:
        return as_schema(self.schema) if self.schema else StructType()

    def pinned_types(self) -> StructType:
        return as_schema(self.pinned) if self.pinned else StructType()
