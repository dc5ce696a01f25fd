"""Helpers for managing databases, tables and views in the Spark catalog."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.functions.sql import join_identifiers, literal, quoted, schema_sql
from tierflow.storage.export import export_snapshot, recover_snapshot
from tierflow.storage.filesystem import Location


def table_name(database: str, table: str) -> str:
    """Return the quoted, qualified name of a table in ``database`` or ``catalog.database``."""
    return f"{_namespace(database)}.{quoted(table)}"


def create_database(
    spark: SparkSession, database: str, path: str | None = None
) -> None:
    """Create a database if it doesn't exist. ``path`` sets the location of its managed tables."""
    location = _location(spark, path) if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_namespace(database)} {location}")


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Register an external Parquet table if absent, then recover its partitions or refresh it."""
    clauses = [f"({schema_sql(schema)})" if schema else "", "USING parquet"]
    if options:
        pairs = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({pairs})")
    if schema and partition_by:
        clauses.append(f"PARTITIONED BY ({join_identifiers(partition_by)})")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {' '.join(clauses)} {_location(spark, path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty external table at ``path``, preserving any existing table or files."""
    Location(spark, path).make_folder()
    register(spark, name, path, schema, partition_by)


def repoint_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> None:
    """Set an external table's location and schema, creating or recreating it if needed."""
    if _is_external(spark, name) and schema_sql(spark.table(name).schema) == schema_sql(
        schema
    ):
        spark.sql(f"ALTER TABLE {name} SET {_location(spark, path)}")
    else:
        unregister(spark, name)
        register(spark, name, path, schema, options=options)


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, keeping its files.

    Raises ValueError for a view, or for a managed table, since dropping one deletes its data.
    """
    if _is_external(spark, name):
        spark.sql(f"DROP TABLE {name}")
    elif spark.catalog.tableExists(name):
        raise ValueError(f"{name} is taken by a managed table or a view")


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, replacing any view or external table with the same name."""
    if _is_external(spark, name):
        unregister(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    base_path: str | None = None,
    unless_current: bool = False,
) -> None:
    """Overwrite a table's data and schema, as :func:`export_snapshot` does for a folder.

    The table is stored under ``base_path``, which defaults to the database location.
    """
    spark = df.sparkSession
    parent = _parent_folder(spark, database, base_path)
    folder = export_snapshot(df, parent.uri, table, unless_current=unless_current)
    repoint_table(spark, table_name(database, table), folder, df.schema)


def recover_table(
    spark: SparkSession, database: str, table: str, base_path: str | None = None
) -> DataFrame | None:
    """Register and return a table written by :func:`replace_table`, or None if there isn't one."""
    folder = recover_snapshot(_parent_folder(spark, database, base_path), table)
    if not folder.children():
        return None
    register(spark, table_name(database, table), folder.uri)
    return spark.table(table_name(database, table))


def preview(
    spark: SparkSession, database: str, table: str, num_rows: int = 5
) -> DataFrame:
    """Print a table's schema and return up to ``num_rows`` rows, without a full scan."""
    df = spark.table(table_name(database, table))
    df.printSchema()
    return df.limit(num_rows)


def _parent_folder(
    spark: SparkSession, database: str, base_path: str | None
) -> Location:
    create_database(spark, database)
    database_path = unquote(spark.catalog.getDatabase(_namespace(database)).locationUri)
    return Location(spark, base_path or database_path)


def _namespace(database: str) -> str:
    return ".".join(map(quoted, database.split(".")))


def _location(spark: SparkSession, path: str) -> str:
    return f"LOCATION {literal(Location(spark, path).absolute().uri)}"


def _is_external(spark: SparkSession, name: str) -> bool:
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    )
