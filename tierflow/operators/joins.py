"""Join helpers that handle skewed keys.

No broadcast hints are used. Spark broadcasts a side if it is below the broadcast threshold and
shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from tierflow.functions.sql import exprs, join_identifiers, quoted
from tierflow.operators.audit_columns import get_payload_schema

_SALT_COLUMN = "_key_lane"
_SALT_BUCKETS = 4


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    AQE only splits a skewed partition if both sides are shuffled solely for the join. It skips the
    optimisation when one side is already partitioned by the key, as an aggregated lookup is, or
    when a downstream step groups by the key. Adding a dummy join key that is always zero prevents
    both cases without changing the result.

    Returns the columns of ``df`` followed by the non-key columns of ``lookup_df``. ``where`` is an
    additional join condition. Input from :func:`repartition_with_salt` is not shuffled again.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        f"{quoted(left_key)} = {quoted(right_key)}"
        for left_key, right_key in key_aliases.items()
    ]
    temp_cols = list(key_aliases.values())
    if _SALT_COLUMN in df.columns:
        lookup_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _lookup_lane"
        )
        predicates.append(f"{_SALT_COLUMN} = _lookup_lane")
        temp_cols += [_SALT_COLUMN, "_lookup_lane"]
    else:
        predicates.append(
            f"(hash({join_identifiers(keys)}) & 0) = (hash({join_identifiers(key_aliases.values())}) & 0)"
        )
    condition = expr(" AND ".join([*predicates, f"({where})"]))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *temp_cols
    )


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key and salt so deduplication and :func:`join_skewed` share one shuffle.

    Best suited to nearly unique keys, since a hot key is only spread over a fixed number of salt
    buckets. Adds a salt column, which is the same for duplicate rows and is dropped by the join.
    """
    salt_expr = f"pmod(hash({join_identifiers(get_payload_schema(df.schema).names)}), {_SALT_BUCKETS}) AS {_SALT_COLUMN}"
    return df.selectExpr("*", salt_expr).repartition(quoted(key), _SALT_COLUMN)


def with_group_totals(df: DataFrame, key: str, agg_exprs: Sequence[str]) -> DataFrame:
    """Add group aggregates to each row without moving a group to one task, as a window would."""
    return join_skewed(df, df.groupBy(key).agg(*exprs(*agg_exprs)), key)


def filter_by_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``keys_df`` before a lookup, keeping null keys.

    Unlike a join, this filter is pushed down to the scan, so Parquet can skip row groups when keys
    increase over time. Only integral keys are guaranteed to sort the same way on both sides, so
    ``df`` is returned unfiltered for other key types.
    """
    key_types = [
        field.dataType for field in (*df.schema, *keys_df.schema) if field.name == key
    ]
    if len(key_types) != 2 or not all(
        isinstance(key_type, IntegralType) for key_type in key_types
    ):
        return df
    key_col = col(quoted(key))
    min_key, max_key = keys_df.select(F.min(key_col), F.max(key_col)).first()
    return df.filter(key_col.isNull() | key_col.between(lit(min_key), lit(max_key)))


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Left anti join using null-safe equality on the ``on`` columns (all columns by default)."""
    return _compared(left_df, right_df, on or left_df.columns, "left_anti")


def split_by_keys(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by null-safe key lookup in ``changes_df``.

    Neither result shuffles ``df`` if Spark knows the changes are small enough to broadcast.
    """
    changed_keys = changes_df.selectExpr(*map(quoted, keys)).distinct()
    return _compared(df, changed_keys, keys, "left_semi"), anti_join_null_safe(
        df, changed_keys, keys
    )


def _compared(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    condition = " AND ".join(f"l.{name} <=> r.{name}" for name in map(quoted, on))
    return left_df.alias("l").join(right_df.alias("r"), expr(condition), how)
