"""Slowly changing dimension (SCD Type 2) history: every row version with its validity period.

A key has at most one version per load date. Window functions run on these daily rows, so their
partition size is bounded by the number of days, regardless of how often a key is received.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import columns, exprs, join_identifiers, quoted
from tierflow.functions.times import utc_day
from tierflow.operators.audit_columns import LOAD_DATE, get_payload_schema
from tierflow.operators.joins import join_skewed, split_by_keys
from tierflow.operators.upsert import get_latest_per_key
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.sources.feed import Feed
from tierflow.storage.daily import DailyTable
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import batch_label
from tierflow.streaming.memory import STATE_PARTITION, PartitionedStateStore
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch

_EPOCH = date(1970, 1, 1)
_UPSERT_OUTCOMES = ("inserted", "updated", "ignored")


def versions(
    source_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions with ``valid_from``, ``valid_to`` and ``is_current``.

    The latest row by ``order_by`` per key and load date starts a version unless it equals the
    previous one. ``valid_to`` is exclusive: it is the next version's start date.
    """
    payload_columns = get_payload_schema(source_df.schema).names
    payload_struct = f"struct({join_identifiers(payload_columns)})"
    window_clause = f"OVER (PARTITION BY {join_identifiers(keys)} ORDER BY {LOAD_DATE})"
    return (
        get_latest_per_key(source_df, [*keys, LOAD_DATE], order_by)
        .selectExpr(
            "*",
            f"lag({payload_struct}) {window_clause} <=> {payload_struct} AS _unchanged",
        )
        .filter("NOT _unchanged")
        .selectExpr(
            *map(quoted, payload_columns),
            f"{LOAD_DATE} AS valid_from",
            f"lead({LOAD_DATE}) {window_clause} AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def history_table(lake: Lakehouse, feed: Feed) -> DailyTable:
    """Return the history table, partitioned by ``valid_to``. Current versions share a partition."""
    return lake.table(DailyTable, "history", feed.table_in("history"), day="valid_to")


def keep_history(
    lake: Lakehouse, feed: Feed, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update a keyed feed's history table from its new bronze rows.

    The latest row per key and load date is kept in state even if it starts no version, since more
    rows may arrive for that date. A batch rebuilds only its own keys from its earliest load date
    onward, so versions closed before that date are neither read nor written.
    """
    target = history_table(lake, feed)
    source_df = clean_stream(lake, feed, target, trigger)
    keys, order_by = list(feed.keys), feed.order_by
    daily_latest_state = PartitionedStateStore(target, "winners", source_df.schema)

    def rebuild_versions(
        updates_df: DataFrame, start_date: date, batch_id: int
    ) -> None:
        affected_days = [
            day for day in target.stored_days() if day is None or day >= start_date
        ]
        existing_df, _ = split_by_keys(
            target.read_days(affected_days), updates_df, keys
        )
        prior_versions = existing_df.filter(f"valid_from < DATE'{start_date}'").drop(
            "valid_to", "is_current"
        )
        combined_df = (
            daily_latest_state.recall_from(
                batch_id, (start_date - _EPOCH).days, updates_df, keys
            )
            .unionByName(prior_versions.withColumnRenamed("valid_from", LOAD_DATE))
            .unionByName(updates_df)
        )
        target.exchange(
            batch_label(batch_id), existing_df, versions(combined_df, keys, order_by)
        )
        daily_latest_state.remember(
            batch_id,
            updates_df.selectExpr("*", f"unix_date({LOAD_DATE}) AS {STATE_PARTITION}"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(
            get_latest_per_key(batch_df, [*keys, LOAD_DATE], order_by)
        ) as updates_df:
            (start_date,) = updates_df.selectExpr(f"min({LOAD_DATE})").first()
            if start_date is not None:
                rebuild_versions(updates_df, start_date, batch_id)

    target.create(versions(source_df, keys, order_by).schema)
    return for_each_batch(source_df, target, process_batch, trigger)


def point_in_time_join(
    facts: DataFrame, history: DataFrame, join_key: str, time_column: str
) -> DataFrame:
    """Left join each fact to the version that was valid on the UTC date of ``time_column``.

    Both sides must have ``join_key``. Validity periods don't overlap, so facts are never duplicated.
    """
    day_expr = utc_day(quoted(time_column))
    validity_condition = (
        f"valid_from <= {day_expr} AND (valid_to IS NULL OR {day_expr} < valid_to)"
    )
    return join_skewed(facts, history, join_key, "left", where=validity_condition)


def count_changes(
    source_df: DataFrame, keys: Sequence[str], load_dates_df: DataFrame
) -> DataFrame:
    """Count the keys an upsert inserts, updates or ignores, and the table's rows, per load date.

    ``load_dates_df`` contains the load dates to report, including those with no clean rows.
    """
    distinct_records = source_df.groupBy(
        *columns(get_payload_schema(source_df.schema).names)
    ).agg(*exprs(f"collect_set({LOAD_DATE}) AS _days"))
    per_key_and_day = (
        distinct_records.selectExpr(
            *map(quoted, keys), "_days", f"explode(_days) AS {LOAD_DATE}"
        )
        .groupBy(*columns([*keys, LOAD_DATE]))
        .agg(*exprs(f"any({LOAD_DATE} = array_min(_days)) AS _has_news"))
    )
    outcomes = per_key_and_day.selectExpr(
        LOAD_DATE,
        f"""CASE WHEN {LOAD_DATE} = min({LOAD_DATE}) OVER (PARTITION BY {join_identifiers(keys)})
            THEN 'inserted' WHEN _has_news THEN 'updated' ELSE 'ignored' END AS effect""",
    )
    count_exprs = [
        f"count_if(effect = '{outcome}') AS {outcome}" for outcome in _UPSERT_OUTCOMES
    ]
    daily_counts = (
        outcomes.unionByName(load_dates_df.select(LOAD_DATE), allowMissingColumns=True)
        .groupBy(LOAD_DATE)
        .agg(*exprs(*count_exprs))
    )
    # Only one row per day remains, so an unpartitioned window is cheap.
    return daily_counts.selectExpr(
        "*", f"sum(inserted) OVER (ORDER BY {LOAD_DATE}) AS table_rows"
    )
