"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.functions.sql import columns, exprs, join_identifiers, quoted
from tierflow.operators.joins import join_skewed

_BIN_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ceil(n / ``one_in``) rows from each stratum of n distinct rows.

    Selects the rows with the smallest seeded hashes in each stratum, so the result is independent
    of row order and task retries. A histogram of the hashes locates the cutoff, and only bins up to
    the cutoff are sorted, each independently. Adds ``stratum_size`` and ``weight`` columns.
    """
    col_names = df.columns
    stratum_window = f"PARTITION BY {join_identifiers(strata)}"
    hashed = df.selectExpr(
        "*",
        f"xxhash64({seed}L, {join_identifiers(col_names)}) AS _ticket",
        f"shiftright(_ticket, {64 - _BIN_BITS}) AS _bin",
    )
    selected_bins = (
        hashed.groupBy(*columns([*strata, "_bin"]))
        .agg(*exprs("count(*) AS _count"))
        .selectExpr(
            "* EXCEPT (_count)",
            f"sum(_count) OVER ({stratum_window} ORDER BY _bin) - _count AS _before",
            f"sum(_count) OVER ({stratum_window}) AS stratum_size",
        )
        .selectExpr("*", f"(stratum_size + {one_in - 1}) DIV {one_in} AS _quota")
        .filter("_before < _quota")
    )
    rank_expr = f"_before + row_number() OVER ({stratum_window}, _bin ORDER BY _ticket, {join_identifiers(col_names)})"
    return (
        join_skewed(hashed, selected_bins, [*strata, "_bin"])
        .selectExpr("*", f"{rank_expr} AS _place")
        .filter("_place <= _quota")
        .selectExpr(
            *map(quoted, col_names), "stratum_size", "stratum_size / _quota AS weight"
        )
    )
