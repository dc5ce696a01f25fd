"""Multiset operations on DataFrames, where duplicate counts are significant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import columns, exprs

_COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and repartitioned before being exploded. All other rows are
    exploded without a shuffle.
    """
    chunk_size = _COPIES_PER_CHUNK
    unchunked = df.filter(f"{count_col} BETWEEN 1 AND {chunk_size}").selectExpr(
        "*", "0L AS _done"
    )
    chunks = df.filter(f"{count_col} > {chunk_size}").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1L, {chunk_size}L)) AS _done"
    )
    return (
        unchunked.union(
            chunks.repartition(_shuffle_partitions(df), *columns(chunks.columns))
        )
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({chunk_size}L, {count_col} - _done))) AS _copy",
        )
        .drop(count_col, "_done", "_copy")
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    partition_expr: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return the deletes and inserts from ``old_df`` to ``new_df``, labelled in ``change_type``.

    Rows are compared on all columns with null-safe equality. Each side is shuffled once, with
    ``partitions`` setting the partition count. Map-side aggregation is avoided because it would
    buffer nearly every row while combining very few.

    ``partition_expr`` can be any expression over a row's values and does not affect the result.
    Rows with the same value are co-located, so their shared values compress well in the shuffle.
    """
    data_cols = columns(new_df.columns)
    signed = old_df.selectExpr("*", "-1 AS _sign").unionByName(
        new_df.selectExpr("*", "1 AS _sign")
    )
    net_counts = (
        signed.withColumn(
            "_group", F.hash(*data_cols) if partition_expr is None else partition_expr
        )
        .repartition(partitions or _shuffle_partitions(new_df), "_group")
        .groupBy("_group", *data_cols)
        .agg(*exprs("sum(_sign) AS _net"))
        .drop("_group")
    )
    changes = net_counts.selectExpr(
        "* EXCEPT (_net)",
        "if(_net > 0, 'insert', 'delete') AS change_type",
        "abs(_net) AS _times",
    )
    return repeat_rows(changes, "_times")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
