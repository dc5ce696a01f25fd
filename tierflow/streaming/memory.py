"""State shared across micro-batches, stored in Parquet instead of Spark's state store.

Batches query it with regular joins and aggregations, which can pre-aggregate and split hot keys.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampType

from tierflow.functions.hashing import FINGERPRINT_COLUMNS, bucket, fingerprint
from tierflow.functions.sql import quoted
from tierflow.functions.times import DAY, time_bucket
from tierflow.operators.joins import join_skewed
from tierflow.operators.schemas import as_schema, create_empty_df
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import Table

STATE_PARTITION = "memory_shelf"


def day_partition_expr(timestamp_expr: str) -> str:
    """Return SQL that partitions state by UTC day. Null timestamps map to 1970-01-01."""
    return f"coalesce({time_bucket(timestamp_expr, DAY)}, 0) AS {STATE_PARTITION}"


def hash_partition_expr(key: str) -> str:
    """Return SQL that hashes ``key`` into a fixed number of state partitions."""
    return f"{bucket(key)} AS {STATE_PARTITION}"


class PartitionedStateStore:
    """Distinct state rows, stored in numbered partitions alongside a stream's target table.

    A batch reads only the partitions it requests and sees only state written by earlier batches.
    A replayed batch therefore reads the same state, regardless of how far its first attempt got.
    """

    def __init__(self, target: Table, name: str, schema: StructType | str):
        self._folder = target.folder / "memory" / name
        self._schema = as_schema(schema)

    def remember(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` to the state, partitioned by its ``STATE_PARTITION`` column."""
        state_columns = map(quoted, self._schema.names)
        state_df = df.selectExpr(
            *state_columns, f"{batch_id}L AS _batch", STATE_PARTITION
        ).hint("rebalance", STATE_PARTITION)
        state_df.write.parquet(
            self._folder.uri, mode="append", partitionBy=STATE_PARTITION
        )

    def recall(
        self, batch_id: int, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the state rows that match ``lookup_df`` on ``keys``.

        Reads only the partitions in the ``STATE_PARTITION`` column of ``lookup_df``, which is
        evaluated more than once and so should be backed by stored data.
        """
        partitions = (
            lookup_df.select(STATE_PARTITION).distinct().collect() if batch_id else []
        )
        return self._read(
            batch_id, [partition for (partition,) in partitions], lookup_df, keys
        )

    def recall_from(
        self,
        batch_id: int,
        min_partition: int,
        lookup_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`recall`, but read all partitions from ``min_partition`` onwards."""
        partitions = (int(name.partition("=")[2]) for name in self._folder.children())
        return self._read(
            batch_id, [p for p in partitions if p >= min_partition], lookup_df, keys
        )

    def _read(
        self,
        batch_id: int,
        partitions: Sequence[int],
        lookup_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        spark = lookup_df.sparkSession
        partition_dirs = (
            self._folder / f"{STATE_PARTITION}={partition}" for partition in partitions
        )
        existing_paths = [
            directory.uri for directory in partition_dirs if directory.exists()
        ]
        if not existing_paths:
            return create_empty_df(spark, self._schema)
        schema = StructType([*self._schema]).add("_batch", "long")
        state_df = spark.read.schema(schema).parquet(*existing_paths)
        prior_state_df = state_df.filter(f"_batch < {batch_id}").drop("_batch")
        return join_skewed(
            prior_state_df, lookup_df.select(*keys).distinct(), keys, "left_semi"
        ).distinct()


class StreamDeduplicator:
    """Deduplicates a stream across batches, no matter how late duplicates arrive.

    The state holds a 16-byte fingerprint per row, partitioned by the day of the first timestamp
    column. Duplicates share that day, so a batch reads state only for the days it contains.
    """

    def __init__(self, target: Table, schema: StructType):
        timestamp_columns = [
            field.name for field in schema if isinstance(field.dataType, TimestampType)
        ]
        self._schema = schema
        self._time = quoted(timestamp_columns[0]) if timestamp_columns else None
        self.memory = PartitionedStateStore(
            target,
            "seen",
            ", ".join(f"{column} bigint" for column in FINGERPRINT_COLUMNS),
        )

    def marks(self, prefix: str = "") -> list[str]:
        """Return SQL expressions for a row's ``FINGERPRINT_COLUMNS`` and ``STATE_PARTITION``.

        Pass ``prefix`` to compute them from the fields of a struct instead.
        """
        partition_expr = (
            day_partition_expr(prefix + self._time)
            if self._time
            else hash_partition_expr(FINGERPRINT_COLUMNS[0])
        )
        return [*fingerprint(self._schema, prefix), partition_expr]

    @contextmanager
    def unseen(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield distinct rows not seen in earlier batches, and update the state after the block."""
        with stored_briefly(
            batch_df.distinct().selectExpr("*", *self.marks())
        ) as fingerprinted_df:
            with stored_briefly(
                self.memory.recall(batch_id, fingerprinted_df, FINGERPRINT_COLUMNS)
            ) as seen_df:
                new_df = fingerprinted_df.join(
                    seen_df, list(FINGERPRINT_COLUMNS), "left_anti"
                )
                yield new_df.drop(*FINGERPRINT_COLUMNS, STATE_PARTITION)
                self.memory.remember(batch_id, new_df)

    @contextmanager
    def unseen_copies(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Like :meth:`unseen`, but keep duplicates within the batch.

        The batch is re-evaluated rather than materialised, so it must be deterministic.
        """
        fingerprinted_df = batch_df.selectExpr("*", *self.marks())
        with stored_briefly(
            self.memory.recall(batch_id, fingerprinted_df, FINGERPRINT_COLUMNS)
        ) as seen_df:
            new_df = (
                fingerprinted_df.join(seen_df, list(FINGERPRINT_COLUMNS), "left_anti")
                if batch_id
                else fingerprinted_df
            )
            yield new_df.drop(*FINGERPRINT_COLUMNS, STATE_PARTITION)
            self.memory.remember(batch_id, new_df)
