"""Start streaming queries that write to tables, and await their termination."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tierflow.errors import CheckpointMissing
from tierflow.storage.tables import Table

BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# Use RocksDB since state can outgrow the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file commit.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Trigger:
    """Trigger interval and micro-batch size limit for a streaming query.

    Attributes:
        interval: Processing-time interval, such as ``"2 minutes"``. If set, the job returns its
            running query immediately. Otherwise, it processes all available data, stops, and
            raises any failure.
        max_files: Maximum number of input files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader configured for this trigger."""
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )


AVAILABLE_NOW = Trigger()


def append_stream(
    df: DataFrame, target: Table, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics, using Spark's file sink."""
    target.create(df.schema)
    return _run_stream(
        df.writeStream.format("parquet").option("path", target.data.uri),
        target,
        trigger,
    )


def for_each_batch(
    df: DataFrame,
    target: Table,
    write_batch: BatchWriter,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, using the target's checkpoint."""
    started_batch_ids = (target.checkpoint / "offsets").children()

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in started_batch_ids:
            # The target may skip a replayed batch, so force execution to commit its state.
            batch_df.write.format("noop").mode("append").save()
        # Spark disables adaptive query execution (AQE) in stateful streams. The batch is already
        # planned, so re-enable it: downstream joins need it to split skewed partitions.
        with _override_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch_with_aqe)
    return _run_stream(writer, target, trigger)


class LiveStreams:
    """Concurrent streaming queries, ordered upstream first. Exiting the ``with`` block stops them all."""

    def __init__(self):
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "LiveStreams":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        failures = [query.exception() for query in self._queries]
        for query in self._queries:
            query.stop()
        if exc_value is None and any(failures):
            raise next(filter(None, failures))

    def add(self, query: StreamingQuery) -> None:
        self._queries.append(query)

    def catch_up(self) -> None:
        """Block until every query has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self._queries):
            continue


def _run_stream(
    writer: DataStreamWriter, target: Table, trigger: Trigger
) -> StreamingQuery:
    if not (target.checkpoint / "offsets").exists() and target.holds_streamed_batches():
        raise CheckpointMissing(
            f"{target.name} has rows, but {target.checkpoint.uri} is missing"
        )
    writer = writer.queryName(f"{target.database}.{target.table}")
    writer = writer.option("checkpointLocation", target.checkpoint.uri)
    if trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    else:
        writer = writer.trigger(availableNow=True)
    # A query copies the session's settings on start, so they can be restored immediately.
    with _start_lock, _override_settings(target.spark, _missing_defaults(target)):
        query = writer.start()
    if not trigger.interval:
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query


def _missing_defaults(target: Table) -> dict[str, str]:
    """Return the default streaming settings that are not already set in the session."""
    defaults = dict(_STATE_DEFAULTS)
    if target.checkpoint.absolute().uri.startswith("file:"):
        parallelism = target.spark.sparkContext.defaultParallelism
        defaults |= _LOCAL_DISK_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(parallelism)
        }
    return {
        key: value
        for key, value in defaults.items()
        if not target.spark.conf.get(key, None)
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
