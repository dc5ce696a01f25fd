"""Feed recordings: folders of Parquet tables that can be analysed or replayed.

``raw_<feed>`` holds bronze rows with their load dates. ``landing_<feed>`` holds the text of
delivered files: ``file_name``, ``landed_on`` and either ``line_text`` (JSON Lines) or
``header_text`` and ``record_text`` (CSV).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.sources.files import percent_decode
from tierflow.storage.filesystem import Location


class Recording:
    """Reader for the Parquet tables in a recording folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return (self._folder / f"{table}.parquet").uri

    def table(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.spark.read.parquet(self.path(table))
        return self._tables[table]

    def raw(self, feed: str) -> DataFrame:
        """Return the bronze rows of a feed."""
        return self.table(f"raw_{feed}")

    def landing(self, feed: str) -> DataFrame:
        """Return the archived text of a feed's landing files."""
        return self.table(f"landing_{feed}")


def restore_files(archive_df: DataFrame, folder: Location) -> dict[date, Location]:
    """Write archived text back to files, and return the subfolder for each delivery date.

    Executors write each file to a folder named after the original. JSON is gzipped to match the
    source format. CSV files with the same date and name are distinguished by their headers.
    """
    is_csv = "header_text" in archive_df.columns
    partition_columns = ["landed_on", "file_name"]
    if is_csv:
        window_spec = "PARTITION BY landed_on, file_name ORDER BY header_text"
        lines_df = archive_df.selectExpr(
            *partition_columns,
            f"format_string('%04d', dense_rank() OVER ({window_spec})) AS header_no",
            f"row_number() OVER ({window_spec}) - rank() OVER ({window_spec}) AS line_no",
            "header_text",
            "record_text",
        )
        partition_columns.append("header_no")
        value_expr = r"if(line_no = 0, concat(header_text, '\n', record_text), record_text) AS value"
        lines_df = lines_df.sortWithinPartitions(
            *partition_columns, "line_no"
        ).selectExpr(*partition_columns, value_expr)
    else:
        num_partitions = int(
            archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        lines_df = archive_df.select(*partition_columns, "line_text").repartition(
            num_partitions, *partition_columns
        )
    lines_df.write.partitionBy(*partition_columns).text(
        folder.uri, compression="none" if is_csv else "gzip"
    )
    return {
        date.fromisoformat(name.partition("=")[2]): folder / name
        for name in folder.children()
    }


def build_original_file_exprs(path_expr: str) -> list[str]:
    """Build SQL that extracts ``file_name`` and ``landed_on`` from a restored file's path."""
    name_expr = percent_decode(f"regexp_extract({path_expr}, '/file_name=([^/]*)/', 1)")
    date_expr = f"date(regexp_extract({path_expr}, '/landed_on=([^/]*)/', 1))"
    return [f"{name_expr} AS file_name", f"{date_expr} AS landed_on"]
