"""Input streams for the monitors."""

from pyspark.sql import DataFrame

from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.sources.feed import Feed
from tierflow.storage.tables import Table
from tierflow.streaming.dedup import deduplicate_stream
from tierflow.streaming.runner import Trigger


def timed_payments(
    lake: Lakehouse, target: Table, trigger: Trigger, max_lateness: str | None = None
) -> DataFrame:
    """Stream cleaned, deduplicated payments with a non-null event time.

    By default there is no watermark and state is unbounded. Setting ``max_lateness``, such as
    ``"15 days"``, bounds the state and drops payments that arrive behind the watermark.
    """
    payments = read_timestamped_rows(lake, TRANSACTIONS, "event_date", target, trigger)
    return deduplicate_stream(
        payments, ("event_date", max_lateness) if max_lateness else None
    )


def read_timestamped_rows(
    lake: Lakehouse, feed: Feed, time_col: str, target: Table, trigger: Trigger
) -> DataFrame:
    """Stream a feed's cleaned rows with a non-null ``time_col``, including duplicates."""
    return (
        clean_stream(lake, feed, target, trigger)
        .drop(LOAD_DATE)
        .filter(f"{time_col} IS NOT NULL")
    )
