"""Ingest landing files into bronze tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import exprs
from tierflow.operators.audit_columns import BATCH_NO, CORRUPT_RECORD, SOURCE_FILE
from tierflow.plans.lakehouse import Lakehouse
from tierflow.sources.feed import Feed
from tierflow.sources.json_files import is_valid_json
from tierflow.storage.catalog import create_database
from tierflow.storage.filesystem import Location
from tierflow.streaming.ingest import ingest
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger


def load_bronze(
    lake: Lakehouse,
    feed: Feed,
    source: str,
    load_date: date | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new files from the feed's folder under ``source`` to its bronze table."""
    create_database(lake.spark, lake.database)
    landing_dir = Location(lake.spark, source) / feed.folder_name
    return ingest(feed, landing_dir.uri, lake.bronze(feed), load_date, trigger)


def build_load_log(bronze_df: DataFrame) -> DataFrame:
    """Count total and corrupt rows per source file and batch. The feed must track source files.

    Bronze stores every line that is not a JSON object in the corrupt record column, but only
    invalid JSON is counted as corrupt here.
    """
    invalid_json_count = f"count_if({CORRUPT_RECORD} IS NOT NULL AND NOT {is_valid_json(CORRUPT_RECORD)})"
    corrupt_count = invalid_json_count if CORRUPT_RECORD in bronze_df.columns else "0L"
    return bronze_df.groupBy(SOURCE_FILE, BATCH_NO).agg(
        *exprs("count(*) AS row_count", f"{corrupt_count} AS corrupt_rows")
    )
