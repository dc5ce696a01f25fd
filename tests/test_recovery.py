"""Check that jobs recover idempotently from a crash between the write and the checkpoint commit."""

from functools import partial
from pathlib import Path

from tests.builders import add_to_bronze, customer, payment, report
from tests.support import reset_catalog, collect_sorted_rows, parametrize_concurrently
from tierflow.maintenance import backfill, history
from tierflow.monitors import (
    balances,
    destinations,
    recent_copies,
    sessions,
    verdicts,
    windows,
)
from tierflow.plans.feeds import CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.silver import load_silver
from tierflow.quality.quarantine import quarantine

LOADS = {
    TRANSACTIONS.name: [
        [payment(1), payment(1), payment(2, at=3_000), payment(3, memo="#tag")],
        [payment(1), payment(4, at=1_500, countryDest="XCC"), payment(5, at=90_000)],
    ],
    FRAUD_REPORTS.name: [[report(4, 1, at=2_000)], [report(1, 1, at=2_000)]],
    CUSTOMERS.name: [[customer(1)], [customer(1, status="closed"), customer(2)]],
}

JOBS = {
    "upsert": (partial(load_silver, feed=CUSTOMERS), CUSTOMERS),
    "history": (partial(history.keep_history, feed=CUSTOMERS), CUSTOMERS),
    "quarantine": (partial(quarantine, feed=TRANSACTIONS), TRANSACTIONS),
    "labels": (backfill.backfill_labels, TRANSACTIONS, FRAUD_REPORTS),
    "hourly totals": (windows.track_hourly_totals, TRANSACTIONS),
    "sessions": (sessions.track_sessions, TRANSACTIONS),
    "recent copies": (recent_copies.drop_recent_copies, TRANSACTIONS),
    "matches": (verdicts.track_matches, TRANSACTIONS, FRAUD_REPORTS),
    "destinations": (destinations.track_destinations, TRANSACTIONS),
    "balances": (balances.track_balances, TRANSACTIONS),
}


def read_output_tables(lake):
    table_names = [table.name for table in lake.spark.catalog.listTables(lake.database)]
    output_names = [name for name in table_names if not name.startswith("bronze")]
    return {
        name: collect_sorted_rows(lake.spark.table(f"{lake.database}.{name}"))
        for name in output_names
    }


@parametrize_concurrently(JOBS)
def test_batch_replay_is_idempotent(lake, name):
    job, *feeds = JOBS[name]
    for load_day in range(2):
        for feed in feeds:
            add_to_bronze(lake, feed, load_day, *LOADS[feed.name][load_day])
        job(lake)
    tables_before = read_output_tables(lake)
    assert tables_before and all(tables_before.values())

    (commit_file,) = Path(lake.storage).rglob("checkpoint/commits/1")
    commit_file.unlink()
    reset_catalog(lake)
    job(lake)
    assert commit_file.exists()
    assert read_output_tables(lake) == tables_before
