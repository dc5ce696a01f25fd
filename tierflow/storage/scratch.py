"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tierflow.storage.filesystem import Location
from tierflow.storage.parquet import compact_writer

_in_use: set[Location] = set()


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted on application exit."""
    scratch_dir = Location(spark, _checkpoint_folder(spark)).new_child(prefix)
    _in_use.add(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[Location]:
    """Like :func:`new_scratch_folder`, but delete the directory when the ``with`` block exits."""
    scratch_dir = new_scratch_folder(spark, prefix)
    try:
        yield scratch_dir
    finally:
        scratch_dir.discard()
        _in_use.remove(scratch_dir)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet so later plans get column pruning and accurate size stats."""
    return IterationState(rows.sparkSession).replace(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files when the ``with`` block exits."""
    state = IterationState(rows.sparkSession)
    try:
        yield state.replace(rows)
    finally:
        state.discard()


class IterationState:
    """Parquet-backed state for an iterative computation. Only the latest iteration is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: Location | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the state with ``rows``, which may derive from it, and read the result back."""
        scratch_dir = new_scratch_folder(self._spark, "rows")
        compact_writer(rows).parquet(scratch_dir.uri)
        self.discard()
        self._current = scratch_dir
        return self._spark.read.schema(rows.schema).parquet(scratch_dir.uri)

    def discard(self) -> None:
        if self._current is not None:
            self._current.discard()
            _in_use.remove(self._current)
            self._current = None


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    A local session without that setting falls back to a temporary directory. On a cluster the
    setting is required, because executors don't share local disks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tierflow-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


@atexit.register
def _cleanup_scratch_folders() -> None:
    with suppress(Py4JError, ConnectionError):
        while _in_use:
            _in_use.pop().discard()
