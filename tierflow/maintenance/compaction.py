"""Compact the small files created by late-arriving rows in a table partitioned by day."""

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.storage.daily import DailyTable

SMALL_FILE_BYTES = 8 * 2**20


def file_counts(table: DailyTable) -> DataFrame:
    """Return ``files``, ``bytes`` and ``row_count`` per partition without reading data columns."""
    file_stats = (
        table.read()
        .groupBy(table.day, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(table.day).agg(
        *exprs(
            "count(*) AS files", "sum(file_size) AS bytes", "sum(count) AS row_count"
        )
    )


def compact(table: DailyTable, label: str) -> None:
    """Rewrite partitions that have multiple files and a small average file size.

    Call again with the same label to resume an interrupted compaction.
    """
    fragmented_partitions = file_counts(table).filter(
        f"files > 1 AND bytes / files < {SMALL_FILE_BYTES}"
    )
    days = table.days_in(fragmented_partitions)
    table.replace_days(f"compaction-{label}", days, table.read_days(days))
