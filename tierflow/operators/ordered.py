"""Window functions over groups that may be too large for one task.

A regular window sorts all rows for a key in a single task. These functions first range-partition
by (key, order) into slices of similar size, so a hot key spans many slices. Windows run within each
slice, and one summary row per key and slice carries state across slice boundaries. Identical rows
land in the same slice, so deduplicate or aggregate them into counts first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.functions.sql import columns, exprs, join_identifiers, quoted
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import cut_lineage


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row for the key, or null for the first row.

    Ties in ``order_by`` are broken by the remaining columns.
    """
    col_names = df.columns
    sort_cols = [
        *order_by,
        *(name for name in col_names if name not in (*keys, *order_by)),
    ]
    row_struct = f"struct({join_identifiers(sort_cols)})"
    partitioned = _range_partition(df, [*keys, *sort_cols])
    boundary_rows = (
        partitioned.groupBy(*columns([*keys, "_slice"]))
        .agg(*exprs(f"max({row_struct}) AS _last"))
        .selectExpr(
            *map(quoted, keys),
            "_last.*",
            f"lead(_slice) OVER ({_cross_slice_window(keys)}) AS _slice",
            "false AS _own",
        )
        .filter("_slice IS NOT NULL")
    )
    return (
        partitioned.unionByName(boundary_rows)
        .selectExpr(
            "*",
            f"lag({row_struct}) OVER ({_within_slice_window(keys, sort_cols)}) AS previous",
        )
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``running_total``, the per-key sum of ``value_col`` up to and including each row."""
    partitioned = _range_partition(df, [*keys, *order_by]).selectExpr(
        "*", f"{quoted(value_col)} AS _step"
    )
    boundary_rows = (
        partitioned.groupBy(*columns([*keys, "_slice"]))
        .agg(*exprs("sum(_step) AS _total"))
        .selectExpr(
            *map(quoted, keys),
            f"sum(_total) OVER ({_cross_slice_window(keys)}) AS _step",
            f"lead(_slice) OVER ({_cross_slice_window(keys)}) AS _slice",
            "false AS _own",
        )
        .filter("_slice IS NOT NULL")
    )
    cumulative_window = (
        f"{_within_slice_window(keys, order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .selectExpr("*", f"sum(_step) OVER ({cumulative_window}) AS running_total")
        .filter("_own")
        .drop("_slice", "_own", "_step")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key of a column that contains no nulls.

    For an even row count, this is the mean of the two middle values. Spark's built-in ``median`` is
    avoided because it holds all distinct values for a key in one task's memory.
    """
    value_counts = df.groupBy(*columns([*keys, value_col])).agg(
        *exprs("count(*) AS _count")
    )
    group_sizes = value_counts.groupBy(*columns(keys)).agg(
        *exprs("sum(_count) AS _size")
    )
    cumulative_counts = with_running_total(value_counts, keys, [value_col], "_count")
    contains_midpoint = (
        "_size BETWEEN 2 * (running_total - _count) AND 2 * running_total"
    )
    middle_values = join_skewed(
        cumulative_counts, group_sizes, keys, where=contains_midpoint
    )
    return middle_values.groupBy(*columns(keys)).agg(
        *exprs(f"avg({quoted(value_col)}) AS median")
    )


def _range_partition(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialise the result to keep them the same for all readers.
    partitioned = df.repartitionByRange(*columns(sort_cols))
    return cut_lineage(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", "true AS _own")
    )


def _cross_slice_window(keys: Sequence[str]) -> str:
    return f"PARTITION BY {join_identifiers(keys)} ORDER BY _slice"


def _within_slice_window(keys: Sequence[str], sort_cols: Sequence[str]) -> str:
    return f"PARTITION BY {join_identifiers(keys)}, _slice ORDER BY _own, {join_identifiers(sort_cols)}"
