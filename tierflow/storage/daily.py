"""A date-partitioned table whose writes process only the affected partitions."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators.joins import anti_join_null_safe
from tierflow.storage.partitioned import NULL_PARTITION, PartitionedTable

Day = date | None


class DailyTable(PartitionedTable):
    """A table partitioned by a date column. Rows with a null date share one partition."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        path: str,
        day: str = "event_day",
    ):
        super().__init__(spark, database, table, path, [day])
        self.day = day

    def stored_days(self) -> list[Day]:
        """Return the dates of the existing partitions."""
        values = (name.partition("=")[2] for name in self.data.children())
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def days_in(self, df: DataFrame) -> list[Day]:
        """Return the partition dates present in ``df``."""
        return [day for (day,) in self.partitions_in(df)]

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the given date partitions without listing the files of other partitions."""
        return self.read_partitions(list(zip(days)))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._add(df)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows that aren't in the table yet. ``df`` must already be deduplicated.

        This is idempotent and safe to retry after a partial write.
        """
        if self.stored_days():
            self._add_missing(df)
        else:
            self._add(df)

    def upsert(self, label: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key. Keys must be unique and must determine the partition date."""
        days = self.days_in(updates_df)
        unchanged_df = anti_join_null_safe(self.read_days(days), updates_df, keys)
        self.replace_days(label, days, unchanged_df.unionByName(updates_df))

    def replace_days(self, label: str, days: Collection[Day], df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``, at most once per label."""
        self.replace_partitions(label, list(zip(days)), df)
