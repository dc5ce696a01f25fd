"""Storage layout of the lakehouse tables."""

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from tierflow.sources.feed import Feed
from tierflow.storage.evolving import EvolvingTable
from tierflow.storage.filesystem import Location
from tierflow.storage.partitioned import ByColumnsTable
from tierflow.storage.tables import AppendTable, SnapshotTable, Table

T = TypeVar("T", bound=Table)


@dataclass(frozen=True)
class Lakehouse:
    """A storage root and the database in which its tables are registered."""

    spark: SparkSession
    storage: str
    database: str

    @property
    def exports(self) -> str:
        """Default destination for published snapshots."""
        return self.folder("exports").uri

    def bronze(self, feed: Feed) -> EvolvingTable:
        """Return the bronze table that holds a feed's raw rows."""
        table_dir = self.folder("bronze", feed.folder_name)
        return EvolvingTable(
            self.spark, self.database, feed.table_in("bronze"), table_dir.uri
        )

    def silver(
        self, feed: Feed, new_build: bool = False
    ) -> SnapshotTable | AppendTable | ByColumnsTable:
        """Return a feed's silver table for the latest build, or a new one if ``new_build`` is set.

        Each build is a directory with its own data, checkpoint and deduplication state, so starting
        a new build resets all three together without deleting anything.
        """
        builds_dir = self.folder("silver", feed.folder_name)
        latest_build = max(
            (int(name.partition("-")[2]) for name in builds_dir.children()), default=1
        )
        table_dir = builds_dir / f"build-{latest_build + new_build:04d}"
        table_args = self.spark, self.database, feed.table_in("silver"), table_dir.uri
        if feed.partition_by:
            return ByColumnsTable(*table_args, feed.partition_by)
        return SnapshotTable(*table_args) if feed.keys else AppendTable(*table_args)

    def table(self, table_cls: type[T], area: str, name: str, **options) -> T:
        """Return a table of type ``table_cls`` stored under ``area/name``."""
        return table_cls(
            self.spark, self.database, name, self.folder(area, name).uri, **options
        )

    def folder(self, *parts: str) -> Location:
        """Return the location of a directory under the storage root."""
        return Location(self.spark, self.storage) / "/".join(parts)
