"""Queries that replay a recording through a monitor, restarting halfway, and read its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierflow.monitors import (
    balances,
    destinations,
    recent_copies,
    sessions,
    verdicts,
    windows,
)
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.replay import Replay
from tierflow.sources.feed import Feed


def stream_hourly_totals(spark: SparkSession, recording: str) -> DataFrame:
    """Return payment totals per hour and origin country."""
    lake = _run_monitor(spark, recording, windows.track_hourly_totals)
    return windows.hourly_totals_table(lake).read().drop("event_day")


def stream_burst_alerts(spark: SparkSession, recording: str) -> DataFrame:
    """Return the ten-minute windows in which a customer made five or more payments."""
    lake = _run_monitor(spark, recording, windows.track_bursts)
    return windows.bursts_table(lake).read().drop("event_day")


def stream_customer_sessions(spark: SparkSession, recording: str) -> DataFrame:
    """Return each customer's payment sessions, using a 30-minute inactivity gap."""
    lake = _run_monitor(spark, recording, sessions.track_sessions)
    return sessions.sessions_table(lake).read().drop("end_day")


def stream_bounded_dedup(spark: SparkSession, recording: str) -> DataFrame:
    """Return cleaned payments, deduplicated within a seven-day horizon."""
    lake = _run_monitor(spark, recording, recent_copies.drop_recent_copies)
    return recent_copies.deduplicated_table(lake).read()


def stream_report_matching(spark: SparkSession, recording: str) -> DataFrame:
    """Return payments that received a fraud report within a week, with the reporting delay."""
    lake = _run_monitor(spark, recording, verdicts.track_matches, FRAUD_REPORTS)
    return verdicts.matches_table(lake).read()


def stream_new_destinations(spark: SparkSession, recording: str) -> DataFrame:
    """Return alerts for existing customers' first payments to new destination countries."""
    lake = _run_monitor(spark, recording, destinations.track_destinations)
    alerts = destinations.alerts_table(lake).read()
    return alerts.select(
        "customer_id", "countryDest", "first_seen", "known_destinations", "max_amount"
    )


def stream_account_balances(spark: SparkSession, recording: str) -> DataFrame:
    """Return each account's latest known balance."""
    lake = _run_monitor(spark, recording, balances.track_balances)
    return balances.balances_table(lake).read()


def _run_monitor(
    spark: SparkSession,
    recording: str,
    monitor: Callable[[Lakehouse], object],
    *extra_feeds: Feed
) -> Lakehouse:
    replay = Replay(spark, recording)
    replay.in_two_runs(monitor, TRANSACTIONS, *extra_feeds)
    return replay.lake
