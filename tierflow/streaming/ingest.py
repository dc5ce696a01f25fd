"""Incrementally ingest new files from a landing directory into an append-only table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.times import today
from tierflow.operators.audit_columns import (
    BATCH_NO,
    LOAD_DATE,
    SOURCE_FILE,
    get_payload_schema,
)
from tierflow.sources.feed import Feed
from tierflow.sources.files import stream_file_names
from tierflow.storage.evolving import EvolvingTable
from tierflow.storage.tables import batch_label
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch

# File names are collected to the driver, so a larger backlog is split across several batches.
MAX_FILES_PER_BATCH = 10_000


def ingest(
    feed: Feed,
    landing_dir: str,
    target: EvolvingTable,
    load_date: date | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each file's rows exactly once, tagged with ``load_date`` (default: the current date).

    A feed with a fixed schema is streamed directly. With schema evolution, the stream lists the
    names of new files, and each batch infers its schema from just those files. Inference cost
    therefore scales with the new data rather than the directory's history, and new columns are
    picked up without restarting the stream.
    """
    spark = target.spark
    declared_schema = feed.declared_schema()

    def add_audit_columns(df: DataFrame, batch_id: int) -> DataFrame:
        df = df.selectExpr("*", f"DATE'{load_date or today()}' AS {LOAD_DATE}")
        if feed.trace_files:
            return df.selectExpr("*", f"{batch_id}L AS {BATCH_NO}")
        return df.drop(SOURCE_FILE)

    def append_rows(df: DataFrame, batch_id: int) -> None:
        target.append(batch_label(batch_id), add_audit_columns(df, batch_id))

    def append_files(paths_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in paths_df.collect()]
        known_schema = get_payload_schema(target.schema())
        pinned_types = feed.pinned_types()
        df = (
            feed.format.read_new(
                spark, paths, known_schema, len(declared_schema), pinned_types
            )
            if paths
            else None
        )
        if df is not None:
            append_rows(df, batch_id)

    trigger = replace(trigger, max_files=trigger.max_files or MAX_FILES_PER_BATCH)
    reader = trigger.reader(spark)
    if feed.evolve:
        stream_df = stream_file_names(reader, landing_dir)
        write_batch = append_files
    else:
        stream_df = feed.format.read(reader, landing_dir, declared_schema)
        write_batch = append_rows
    if declared_schema and target.stored_schema() is None:
        target.create(
            add_audit_columns(
                feed.format.read(spark.read, [], declared_schema), 0
            ).schema
        )
    else:
        target.recover()
    return for_each_batch(stream_df, target, write_batch, trigger)
