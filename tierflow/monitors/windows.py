"""Event-time window aggregations, updated when late payments arrive."""

from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import exprs
from tierflow.functions.times import utc_day
from tierflow.monitors.inputs import timed_payments
from tierflow.plans.lakehouse import Lakehouse
from tierflow.storage.daily import DailyTable
from tierflow.streaming.merge import upsert_stream_by_day
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger

_TOTALS = ("count(*) AS payment_count", "sum(amount) AS amount_sum")
_WINDOW_DAY = f"{utc_day('window.start')} AS event_day"


def hourly_totals_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "monitors", "hourly_totals")


def track_hourly_totals(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW, max_lateness: str | None = None
) -> StreamingQuery:
    """Upsert the payment count, total amount and maximum amount per hour and origin country."""
    target = hourly_totals_table(lake)
    totals = (
        timed_payments(lake, target, trigger, max_lateness)
        .groupBy(window("event_date", "1 hour"), "countryOrig")
        .agg(*exprs(*_TOTALS, "max(amount) AS max_amount"))
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)", _WINDOW_DAY)
    )
    return upsert_stream_by_day(totals, target, ["hour_start", "countryOrig"], trigger)


def bursts_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "monitors", "burst_alerts")


def track_bursts(
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
    max_lateness: str | None = None,
    min_payments: int = 5,
) -> StreamingQuery:
    """Alert when a customer makes at least ``min_payments`` payments in a sliding window.

    Windows are ten minutes long and slide every five minutes.
    """
    target = bursts_table(lake)
    # Counts only increase, so an alert can be updated but never retracted.
    alerts = (
        timed_payments(lake, target, trigger, max_lateness)
        .groupBy("customer_id", window("event_date", "10 minutes", "5 minutes"))
        .agg(*exprs(*_TOTALS))
        .filter(f"payment_count >= {min_payments}")
        .selectExpr("*", "window.start AS window_start", _WINDOW_DAY)
        .select(
            "customer_id", "window_start", "payment_count", "amount_sum", "event_day"
        )
    )
    return upsert_stream_by_day(
        alerts, target, ["customer_id", "window_start"], trigger
    )
