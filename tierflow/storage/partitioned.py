"""Partitioned tables that limit reads and writes to the affected partitions."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import IncompleteWrite
from tierflow.functions.hashing import bucket
from tierflow.functions.sql import columns, exprs, quoted, type_sql
from tierflow.operators.joins import split_by_keys, anti_join_null_safe
from tierflow.operators.schemas import create_empty_df
from tierflow.storage import catalog
from tierflow.storage.parquet import compact_writer
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import Table

# The values of a table's partition columns.
Partition = tuple

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable(Table):
    """A table with Hive-style partitioning. Partition values must be safe in directory names."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        path: str,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, database, table, path)
        self.partition_by = list(partition_by)

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return list(
            map(tuple, df.select(*columns(self.partition_by)).distinct().collect())
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        partition_dirs = [
            self.data / self._folder_name(partition) for partition in set(partitions)
        ]
        existing_paths = [
            directory.uri for directory in partition_dirs if directory.exists()
        ]
        if not existing_paths:
            return create_empty_df(self.spark, self.stored_schema())
        reader = self.spark.read.schema(self.stored_schema()).option(
            "basePath", self.data.uri
        )
        return reader.parquet(*existing_paths)

    def exchange(
        self,
        label: str,
        old_df: DataFrame,
        new_df: DataFrame,
        insert_only_df: DataFrame | None = None,
    ) -> None:
        """Replace the distinct stored rows in ``old_df`` with ``new_df``, once per label.

        Rows present in both cancel out, so only partitions with net changes are rewritten. Distinct
        rows known to be in neither can be passed as ``insert_only_df`` to skip the comparison.
        """
        signed_df = old_df.selectExpr("*", "-1 AS _sign").unionByName(
            new_df.selectExpr("*", "1 AS _sign")
        )
        net_df = signed_df.groupBy(*columns(old_df.columns)).agg(
            *exprs("sum(_sign) AS _sign")
        )
        if insert_only_df is not None:
            net_df = net_df.unionByName(insert_only_df.selectExpr("*", "1L AS _sign"))
        with stored_briefly(
            self._with_partition(net_df.filter("_sign != 0"))
        ) as changes_df:
            partitions = self.partitions_in(changes_df)
            unchanged_df = anti_join_null_safe(
                self.read_partitions(partitions), changes_df.filter("_sign < 0")
            )
            inserts_df = changes_df.filter("_sign > 0").drop("_sign")
            self.replace_partitions(
                label, partitions, unchanged_df.unionByName(inserts_df)
            )

    def replace_partitions(
        self, label: str, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, once per label.

        ``df`` usually derives from the partitions it replaces, so it is staged first. An
        interrupted write is completed from the staged copy on the next call. There is only one
        staging directory, so data left by an interrupted run never outlasts the next write.
        """
        commit_marker = self._receipts / label
        plan_file = self._staging / "_plan.json"
        if commit_marker.exists():
            return
        plan = json.loads(plan_file.read_text()) if plan_file.exists() else None
        new_staging_dir = None
        if plan is None or (self._receipts / plan["label"]).exists():
            new_staging_dir = self.folder.written_child(
                self._staging.name, compact_writer(df)
            )
            plan = {"label": label, "folders": list(map(self._folder_name, partitions))}
            plan_file.write_text(json.dumps(plan))
        elif plan["label"] != label:
            raise IncompleteWrite(
                f"Repeat {plan['label']} on {self.name} before any other write"
            )
        staged_df = self.spark.read.schema(df.schema).parquet(self._staging.uri)
        self._overwrite(staged_df, plan["folders"])
        commit_marker.write_text("")
        if new_staging_dir:
            new_staging_dir.discard()

    def _add(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.data.uri)
        self.spark.catalog.recoverPartitions(self._files_name)

    def _add_missing(self, df: DataFrame) -> None:
        with stored_briefly(df) as df:
            self._add(
                anti_join_null_safe(df, self.read_partitions(self.partitions_in(df)))
            )

    def _overwrite(self, df: DataFrame, partition_dirs: Collection[str]) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.data.uri)
        # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
        empty_df = df.drop(*self.partition_by).limit(0)
        for stale_dir in set(partition_dirs) - set(
            map(self._folder_name, self.partitions_in(df))
        ):
            empty_df.write.mode("overwrite").parquet((self.data / stale_dir).uri)
        self.spark.catalog.recoverPartitions(self._files_name)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        rebalanced_df = df.hint("rebalance", *columns(self.partition_by))
        return compact_writer(rebalanced_df).partitionBy(*self.partition_by)

    def _folder_name(self, partition: Partition) -> str:
        values = (NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df

    @property
    def _files_name(self) -> str:
        return self.name

    def _register(self, schema: StructType) -> None:
        catalog.create_table(
            self.spark, self._files_name, self.data.uri, schema, self.partition_by
        )


class DerivedPartitionTable(PartitionedTable):
    """A table whose partition columns are derived from its data columns and hidden by a view.

    The files are registered as ``<name>_stored``.
    """

    def create(self, schema: StructType) -> None:
        physical_schema = self._with_partition(
            create_empty_df(self.spark, schema)
        ).schema
        if (self.stored_schema() or physical_schema).names != physical_schema.names:
            raise ValueError(
                f"{self.name} was built with other partition columns; rebuild it"
            )
        super().create(physical_schema)

    def own_columns(self) -> list[str]:
        return [name for name in super().own_columns() if name not in self.partition_by]

    def with_keys_of(self, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``changes_df`` on ``keys``, with hidden columns."""
        candidates_df = self._may_hold(changes_df).drop(*self.partition_by)
        return split_by_keys(candidates_df, changes_df, keys)[0]

    def append(self, label: str, df: DataFrame) -> None:
        """Append rows once per label. The rows must be distinct and not already in the table."""
        commit_marker = self._receipts / label
        start_marker = self._receipts / f"{label}.begun"
        if commit_marker.exists():
            return
        if start_marker.exists():
            self._add_missing(self._with_partition(df))
        else:
            start_marker.write_text("")
            self._add(self._with_partition(df))
        commit_marker.write_text("")

    def _may_hold(self, changes_df: DataFrame) -> DataFrame:
        return self._files()

    def _shown(self, schema: StructType) -> list[str]:
        return super()._shown(
            StructType([f for f in schema if f.name not in self.partition_by])
        )

    @property
    def _files_name(self) -> str:
        return catalog.table_name(self.database, f"{self.table}_stored")

    def _register(self, schema: StructType) -> None:
        # The catalog entry may still point to a previous build of the table.
        catalog.unregister(self.spark, self._files_name)
        super()._register(schema)
        query = f"SELECT {', '.join(self._shown(schema))} FROM {self._files_name}"
        catalog.replace_view(self.spark, self.name, query)


class BucketedTable(DerivedPartitionTable):
    """A table hash-partitioned by key into a fixed number of buckets."""

    def __init__(
        self, spark: SparkSession, database: str, table: str, path: str, key: str
    ):
        super().__init__(spark, database, table, path, ["key_bucket"])
        self._key = key

    def _may_hold(self, changes_df: DataFrame) -> DataFrame:
        return self.read_partitions(
            self.partitions_in(self._with_partition(changes_df))
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{bucket(quoted(self._key))} AS key_bucket")


class ByColumnsTable(DerivedPartitionTable):
    """A table partitioned by arbitrary columns. Filters on those columns prune partitions.

    Spark reads an empty string in a partition path back as null. To avoid that, each value is
    URL-encoded, with ``~`` in place of ``%``, and prefixed with a hyphen. The view decodes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        path: str,
        partition_by: Sequence[str],
    ):
        self._encoded = {name: f"by_{name}" for name in partition_by}
        super().__init__(spark, database, table, path, list(self._encoded.values()))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        encode_exprs = [
            f"'-' || translate(replace(url_encode(string({quoted(name)})), '*', '%2A'), '%', '~')"
            f" AS {quoted(encoded_name)}"
            for name, encoded_name in self._encoded.items()
        ]
        return df.selectExpr("*", *encode_exprs)

    def _shown(self, schema: StructType) -> list[str]:
        decode_exprs = {
            quoted(
                name
            ): f"CAST(url_decode(translate(substr({quoted(encoded_name)}, 2), '~', '%'))"
            f" AS {type_sql(schema[name].dataType)}) AS {quoted(name)}"
            for name, encoded_name in self._encoded.items()
        }
        return [decode_exprs.get(column, column) for column in super()._shown(schema)]
