"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.errors import KeyConflict
from tierflow.functions.sql import columns, exprs, join_identifiers, literal, quoted
from tierflow.operators.joins import join_skewed, split_by_keys, anti_join_null_safe


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregation rather than a window, so a hot key is reduced to one row
    per task before the shuffle.
    """
    col_names = df.columns
    sort_cols = [
        *order_by,
        *(name for name in col_names if name not in (*keys, *order_by)),
    ]
    if not sort_cols:
        return df.distinct()
    latest = df.groupBy(*columns(keys)).agg(
        *exprs(f"max(struct({join_identifiers(sort_cols)})) AS _latest")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in col_names
        )
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    fail_on_ties: bool = False,
) -> DataFrame:
    """Update rows with matching keys and insert the rest. Idempotent, and never deletes.

    With ``order_by``, the latest row per key across both inputs is kept, so stale late-arriving
    rows are ignored. Ties are broken by the remaining columns, or raise :class:`KeyConflict` if
    ``fail_on_ties`` is set. Without ``order_by``, changes always overwrite existing rows, and
    conflicting changes for the same key raise :class:`KeyConflict`.
    """
    if order_by:
        matched_df, unmatched_df = split_by_keys(target_df, changes_df, keys)
        versions = matched_df.unionByName(changes_df)
        if fail_on_ties:
            _raise_on_conflicts(versions.distinct(), [*keys, *order_by])
        return unmatched_df.unionByName(get_latest_per_key(versions, keys, order_by))
    changes_df = changes_df.distinct()
    _raise_on_conflicts(changes_df, keys)
    return anti_join_null_safe(target_df, changes_df, keys).unionByName(changes_df)


def find_key_conflicts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return keys with multiple distinct ``versions``, which an unordered upsert would reject.

    ``differing_columns`` lists the columns that differ between versions, and ``resolvable``
    indicates whether ``order_by`` alone identifies a single latest version.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    diff_exprs = ", ".join(
        f"if(min(struct({quoted(name)})) != max(struct({quoted(name)})), {literal(name)}, NULL)"
        for name in non_key_cols
    )
    sort_key = f"struct({join_identifiers(order_by)})"
    versions = df.distinct()
    key_stats = versions.groupBy(*columns(keys)).agg(
        *exprs(
            "count(*) AS versions",
            f"concat_ws(',', {diff_exprs}) AS differing_columns",
            f"max({sort_key}) AS _best",
        )
    )
    latest = join_skewed(
        versions, key_stats.filter("versions > 1"), keys, where=f"{sort_key} = _best"
    )
    grouped = latest.groupBy(*columns([*keys, "versions", "differing_columns"]))
    return grouped.agg(*exprs("count(*) = 1 AS resolvable"))


def _raise_on_conflicts(versions: DataFrame, keys: Sequence[str]) -> None:
    conflicts = (
        versions.groupBy(*columns(keys))
        .count()
        .filter("count > 1")
        .drop("count")
        .take(5)
    )
    if conflicts:
        examples = [row.asDict() for row in conflicts]
        raise KeyConflict(
            f"Keys such as {examples} have several versions; give an ordering"
        )
