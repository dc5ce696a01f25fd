"""Clean bronze rows.

All steps except deduplication are row-level and work on both batch and streaming DataFrames. Spark
collapses them into a single filter and projection.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tierflow.functions.sql import columns, exprs, literal, quoted, type_sql
from tierflow.functions.times import DAY, FEED_TIME_FORMAT, parse_utc
from tierflow.operators.audit_columns import (
    AUDIT_COLUMNS,
    CORRUPT_RECORD,
    LOAD_DATE,
    get_payload_schema,
)
from tierflow.operators.schemas import is_nested

FIRST_DAY = "first_day"


@dataclass(frozen=True)
class CleaningRules:
    """Rules for validating and standardising rows.

    Attributes:
        marker: String prefix that identifies a tag or comment row. Values are not trimmed first.
        keep_nulls: If false, a null in any column drops the row.
        required: Columns that must be non-null, if present, regardless of ``keep_nulls``.
        optional: Columns that may be null regardless of ``keep_nulls``. Nested columns are
            implicitly optional.
        unfilled: Columns excluded from standardisation, so numeric nulls are not filled with 0.
        date_columns: Columns to parse as dates. Defaults to those whose name contains ``date``.
        date_format: Format of the date columns, interpreted as UTC.
        drop_bad_dates: If true, drop rows with unparseable dates. Otherwise the dates become null.
        key_fallback: Column to copy to ``id`` when there is no ``id`` column.
    """

    marker: str = "#"
    keep_nulls: bool = False
    required: tuple[str, ...] = ("country",)
    optional: tuple[str, ...] = ()
    unfilled: tuple[str, ...] = ()
    date_columns: tuple[str, ...] | None = None
    date_format: str = FEED_TIME_FORMAT
    drop_bad_dates: bool = False
    key_fallback: str | None = "numeric_code"

    def marker_tests(self, schema: StructType) -> dict[str, str]:
        """Map each string column to a SQL predicate for the marker prefix (null for null input)."""
        return {
            field.name: f"startswith({quoted(field.name)}, {literal(self.marker)})"
            for field in get_payload_schema(schema)
            if isinstance(field.dataType, StringType)
        }

    def null_tests(self, schema: StructType) -> dict[str, str]:
        """Map each column that must be non-null to a SQL predicate that matches nulls."""
        return {
            field.name: f"{quoted(field.name)} IS NULL"
            for field in get_payload_schema(schema)
            if field.name in self.required
            or not (
                self.keep_nulls
                or field.name in self.optional
                or is_nested(field.dataType)
            )
        }

    def bad_date_tests(self, schema: StructType) -> dict[str, str]:
        """Map each validated date column to a SQL predicate for non-null, unparseable values."""
        return {
            field.name: f"{quoted(field.name)} IS NOT NULL AND {self.standard_value(field)} IS NULL"
            for field in get_payload_schema(schema)
            if self.drop_bad_dates and self._is_date(field)
        }

    def first_fault(self, schema: StructType) -> str:
        """Return SQL for a row's first violation: a (``reason``, ``bad_column``) struct or null."""
        checks_by_reason = {
            "marker": self.marker_tests(schema),
            "null_value": self.null_tests(schema),
            "bad_date": self.bad_date_tests(schema),
        }
        cases = [
            f"WHEN {predicate} THEN struct('{reason}' AS reason, {literal(name)} AS bad_column)"
            for reason, checks in checks_by_reason.items()
            for name, predicate in checks.items()
        ]
        null_struct = "CAST(NULL AS struct<reason: string, bad_column: string>)"
        return f"CASE {' '.join(cases)} END" if cases else null_struct

    def standard_value(self, field: StructField) -> str:
        """Return SQL to standardise a column: dates become timestamps, null or NaN numbers 0."""
        col_expr = quoted(field.name)
        if field.name in self.unfilled:
            return col_expr
        if self._is_date(field):
            if isinstance(field.dataType, DateType):
                return f"timestamp_seconds(unix_date({col_expr}) * {DAY}L)"
            return parse_utc(col_expr, self.date_format)
        zero = f"CAST(0 AS {type_sql(field.dataType)})"
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return f"coalesce(nanvl({col_expr}, {zero}), {zero})"
        if isinstance(field.dataType, NumericType):
            return f"coalesce({col_expr}, {zero})"
        return col_expr

    def _is_date(self, field: StructField) -> bool:
        if not isinstance(field.dataType, (StringType, DateType)):
            return False
        if self.date_columns is None:
            return "date" in field.name
        return field.name in self.date_columns


STRICT = CleaningRules()
LENIENT = CleaningRules(keep_nulls=True)
DIMENSION = CleaningRules(drop_bad_dates=True)


def drop_corrupt(df: DataFrame) -> DataFrame:
    """Filter out records that failed to parse and drop the corrupt record column."""
    if CORRUPT_RECORD not in df.columns:
        return df
    return df.filter(f"{CORRUPT_RECORD} IS NULL").drop(CORRUPT_RECORD)


def drop_invalid(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Filter out rows that fail the marker, null or date checks in ``rules``."""
    schema = df.schema
    null_checks = rules.null_tests(schema)
    reject_predicates = list(null_checks.values())
    for name, marker_check in rules.marker_tests(schema).items():
        # Both forms support Parquet predicate pushdown; wrapping the check in coalesce would not.
        null_guard = "" if name in null_checks else f"{quoted(name)} IS NOT NULL AND "
        reject_predicates.append(null_guard + marker_check)
    reject_predicates.extend(rules.bad_date_tests(schema).values())
    return df.filter(
        " AND ".join(f"NOT ({predicate})" for predicate in reject_predicates) or "true"
    )


def standardise(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Parse dates, fill missing numbers and add the fallback ``id`` if needed. Drop all audit
    columns except the load date."""
    schema = df.schema
    projection = [
        f"{rules.standard_value(f)} AS {quoted(f.name)}"
        for f in get_payload_schema(schema)
    ]
    if "id" not in schema.names and rules.key_fallback in schema.names:
        projection.append(f"{rules.standard_value(schema[rules.key_fallback])} AS id")
    if LOAD_DATE in schema.names:
        projection.append(LOAD_DATE)
    return df.selectExpr(*projection)


def clean_with_duplicates(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Return valid, standardised rows with their load date, without deduplicating."""
    return standardise(drop_invalid(drop_corrupt(df), rules), rules)


def clean_and_deduplicate(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Clean rows and deduplicate them across load dates."""
    return clean_with_duplicates(df, rules).drop(*AUDIT_COLUMNS).distinct()


def deduplicate_with_first_day(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping each row's earliest load date as ``first_day``."""
    payload_cols = columns(get_payload_schema(df.schema).names)
    return df.groupBy(*payload_cols).agg(*exprs(f"min({LOAD_DATE}) AS {FIRST_DAY}"))


def clean_with_first_day(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Clean and deduplicate rows, keeping each row's earliest load date."""
    return deduplicate_with_first_day(clean_with_duplicates(df, rules))
