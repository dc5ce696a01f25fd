"""Profile bronze tables and measure the effect of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tierflow.functions.sql import exprs, literal, quoted
from tierflow.functions.times import utc_day
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.cleaning import (
    FIRST_DAY,
    STRICT,
    CleaningRules,
    clean_with_first_day,
)
from tierflow.operators.schemas import build_cast_expr


def profile_columns(df: DataFrame, marker: str = STRICT.marker) -> DataFrame:
    """Return exact per-column counts of nulls, markers, empty strings, NaNs and distinct values.

    The table is scanned once. Grouping by (column, value) distributes the work evenly across the
    cluster, even when there are few columns.
    """
    stack_args = ", ".join(_build_cell_expr(field) for field in df.schema)
    counts = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, other)"
    )
    counts = counts.groupBy("column_name", "text", "other").count()
    # Add zero counts so that an empty table still produces one row per column.
    column_names = ", ".join(map(literal, df.columns))
    zero_counts = df.sparkSession.range(1).selectExpr(
        f"explode(array({column_names})) AS column_name", "0L AS count"
    )
    conditions = {
        "row_count": "true",
        "null_rows": "text IS NULL AND other IS NULL",
        "marker_rows": f"startswith(text, {literal(marker)})",
        "empty_rows": "text = ''",
        "nan_rows": "other = 'NaN'",
    }
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *exprs(
                *(
                    f"sum(if({cond}, count, 0)) AS {name}"
                    for name, cond in conditions.items()
                ),
                "count(coalesce(text, other)) AS distinct_values",
                "max(length(text)) AS max_length",
            )
        )
    )


def count_removals(df: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Count retained rows and rejected rows (by first failing rule) for each load date."""
    outcomes_df = df.selectExpr(
        LOAD_DATE, f"({rules.first_fault(df.schema)}).reason AS fate"
    )
    retained_df = clean_with_first_day(df, rules).selectExpr(FIRST_DAY, "'kept'")
    return (
        outcomes_df.union(retained_df)
        .groupBy(LOAD_DATE)
        .agg(
            *exprs(
                "count_if(NOT fate <=> 'kept') AS rows_in",
                "count_if(fate = 'marker') AS marker_rows",
                "count_if(fate = 'null_value') AS null_rows",
                "count_if(fate = 'bad_date') AS bad_date_rows",
                "count_if(fate IS NULL) - count_if(fate = 'kept') AS duplicate_rows",
                "count_if(fate = 'kept') AS kept_rows",
            )
        )
    )


def compute_arrival_lags(df: DataFrame, event_time_col: str) -> DataFrame:
    """Count rows by the number of days between event time and first load date."""
    lags = df.selectExpr(
        f"datediff({FIRST_DAY}, {utc_day(quoted(event_time_col))}) AS lag_days"
    )
    return lags.dropna().groupBy("lag_days").agg(*exprs("count(*) AS row_count"))


def with_cumulative_share(lags: DataFrame) -> DataFrame:
    """Add the cumulative share of each table's rows that arrived within ``lag_days``."""
    window = "PARTITION BY table_name"
    share = f"sum(row_count) OVER ({window} ORDER BY lag_days) / sum(row_count) OVER ({window})"
    return lags.selectExpr("*", f"{share} AS cumulative_share")


def _build_cell_expr(field: StructField) -> str:
    """Build a column's ``stack`` arguments: name, string value, non-string value cast to string."""
    name = literal(field.name)
    value = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"{name}, {value}, string(NULL)"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalises -0.0 to 0.0, so they count as one value.
        return f"{name}, string(NULL), string({value} + 0D)"
    return f"{name}, string(NULL), {build_cast_expr(field, StringType())}"
