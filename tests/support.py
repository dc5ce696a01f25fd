"""Test helpers for comparing query results and setting up lakehouses."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.lakehouse import Lakehouse
from tierflow.statements import render_statement

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(recording: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the recording."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so this optimizer wrongly assumes the data has no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_path in Path(recording).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_glob)).create_view(table_path.stem)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    columns = [
        map(_strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(df: DataFrame, sql: str, recording: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(recording) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        expected_rows = expected.fetchall()
    assert expected_rows, "The input gives the statement nothing to find"
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def create_lakehouse(spark: SparkSession, base_dir: Path) -> Lakehouse:
    return Lakehouse(spark, str(base_dir / "storage"), f"test_{uuid4().hex}")


def parametrize_concurrently(names: Iterable[str]) -> Callable:
    """Parametrize a function taking ``(lake, name)`` with one test case per name.

    The selected cases run concurrently because a single case leaves most cores idle.
    """

    def decorator(test_func: Callable[[Lakehouse, str], None]) -> Callable:
        futures = {}

        @pytest.mark.parametrize("name", names)
        def test(request, spark, tmp_path_factory, name):
            if not futures:
                selected = [
                    item for item in request.session.items if item.function is test
                ]
                with ThreadPoolExecutor(4) as pool:
                    for case in (item.callspec.params["name"] for item in selected):
                        lake = create_lakehouse(spark, tmp_path_factory.mktemp("lake"))
                        futures[case] = pool.submit(test_func, lake, case)
            futures[name].result()

        return test

    return decorator


def reset_catalog(lake: Lakehouse) -> None:
    """Drop the lakehouse's tables and views to simulate a new session without a metastore."""
    for table in lake.spark.catalog.listTables(lake.database):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        lake.spark.sql(f"DROP {object_type} {lake.database}.{table.name}")


def sql_rows(recording: str, statement_name: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the named statement available as a CTE and return its rows."""
    with connect_duckdb(recording) as connection:
        return connection.sql(
            f"WITH {statement_name} AS ({render_statement(statement_name)}) {query}"
        ).fetchall()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]
    return non_floats, rounded_floats
