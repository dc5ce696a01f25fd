"""Group each customer's payments into sessions.

Spark's ``session_window`` can't update a session it has already emitted, and it sends all of a
customer's rows to one task. This module stores sessions as time intervals that can be merged later.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import exprs
from tierflow.functions.times import seconds_between, time_bucket, utc_day
from tierflow.monitors.inputs import timed_payments
from tierflow.operators.joins import split_by_keys
from tierflow.plans.lakehouse import Lakehouse
from tierflow.storage.daily import DailyTable
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import batch_label
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch

SESSION_GAP_SECONDS = 1_800


def spans(payments: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each customer's payments into time buckets of ``gap`` seconds.

    A bucket never contains two sessions. This bounds the rows per customer per day, regardless of
    payment volume.
    """
    buckets = payments.groupBy(
        *exprs("customer_id", f"{time_bucket('event_date', gap)} AS slot")
    )
    return buckets.agg(
        *exprs(
            "min(event_date) AS first_event",
            "max(event_date) AS last_event",
            "count(*) AS payment_count",
            "sum(amount) AS amount_sum",
        )
    ).drop("slot")


def sessionize(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge each customer's intervals into sessions when they are at most ``gap`` seconds apart."""
    window_spec = "PARTITION BY customer_id ORDER BY first_event"
    previous_end = f"max(last_event) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*",
            f"{seconds_between(previous_end, 'first_event')} > {gap} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
        .groupBy("customer_id", "session")
        .agg(
            *exprs(
                "min(first_event) AS first_event",
                "max(last_event) AS last_event",
                "sum(payment_count) AS payment_count",
                "sum(amount_sum) AS amount_sum",
            )
        )
        .drop("session")
    )


def sessions_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "monitors", "customer_sessions", day="end_day")


def track_sessions(
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
    max_lateness: str | None = None,
    gap: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Incrementally update the sessions table.

    Each batch prunes daily partitions too old to be affected, merges sessions only for its own
    customers, and writes only the partitions in which a session changed.
    """
    target = sessions_table(lake)
    payments = timed_payments(lake, target, trigger, max_lateness)

    def build_sessions(intervals: DataFrame) -> DataFrame:
        return sessionize(intervals, gap).selectExpr(
            "*", f"{utc_day('last_event')} AS end_day"
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with stored_briefly(spans(batch, gap)) as incoming:
            min_end_day, max_start_seconds = incoming.selectExpr(
                utc_day(f"min(first_event) - INTERVAL {gap} SECONDS"),
                f"unix_seconds(max(last_event)) + {gap}",
            ).first()
            if min_end_day is not None:
                recent = target.read_days(
                    [day for day in target.stored_days() if day >= min_end_day]
                )
                candidates = recent.filter(
                    f"first_event <= timestamp_seconds({max_start_seconds})"
                )
                existing, _ = split_by_keys(candidates, incoming, ["customer_id"])
                merged = build_sessions(existing.drop("end_day").unionByName(incoming))
                target.exchange(batch_label(batch_id), existing, merged)

    target.create(build_sessions(spans(payments, gap)).schema)
    events = payments.select("customer_id", "event_date", "amount")
    return for_each_batch(events, target, merge_batch, trigger)
