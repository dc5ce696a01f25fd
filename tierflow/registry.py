"""Registry of the built-in queries and the streaming jobs downstream of bronze, keyed by name."""

from collections.abc import Callable
from functools import partial
from importlib import import_module
from inspect import getmembers, isfunction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierflow.maintenance import backfill, history
from tierflow.models import screening
from tierflow.monitors import (
    balances,
    destinations,
    recent_copies,
    sessions,
    verdicts,
    windows,
)
from tierflow.plans.feeds import CUSTOMERS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.quality.quarantine import quarantine, quarantine_table
from tierflow.storage.tables import Table

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans landing quality maintenance analytics monitors networks models".split()
)


class StreamingJob(NamedTuple):
    """A job function that takes a lakehouse and a trigger, paired with its output table."""

    run: Callable[..., StreamingQuery]
    table: Callable[[Lakehouse], Table]


STREAMING_JOBS = {
    "account-balances": StreamingJob(balances.track_balances, balances.balances_table),
    "bursts": StreamingJob(windows.track_bursts, windows.bursts_table),
    "customer-history": StreamingJob(
        partial(history.keep_history, feed=CUSTOMERS),
        partial(history.history_table, feed=CUSTOMERS),
    ),
    "fraud-scores": StreamingJob(screening.score_stream, screening.scores_table),
    "hourly-totals": StreamingJob(
        windows.track_hourly_totals, windows.hourly_totals_table
    ),
    "latest-verdicts": StreamingJob(backfill.backfill_labels, backfill.verdicts_table),
    "new-destinations": StreamingJob(
        destinations.track_destinations, destinations.alerts_table
    ),
    "quarantine": StreamingJob(
        partial(quarantine, feed=TRANSACTIONS),
        partial(quarantine_table, feed=TRANSACTIONS),
    ),
    "recent-copies": StreamingJob(
        recent_copies.drop_recent_copies, recent_copies.deduplicated_table
    ),
    "report-matches": StreamingJob(verdicts.track_matches, verdicts.matches_table),
    "sessions": StreamingJob(sessions.track_sessions, sessions.sessions_table),
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tierflow.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
