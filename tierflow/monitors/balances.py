"""Maintain each account's latest known balance."""

from pyspark.sql.streaming import StreamingQuery

from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.quality.balances import build_postings
from tierflow.storage.partitioned import BucketedTable
from tierflow.streaming.merge import upsert_stream
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger


def balances_table(lake: Lakehouse) -> BucketedTable:
    return lake.table(BucketedTable, "monitors", "account_balances", key="account")


def track_balances(lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert each account's latest posting. Older postings and duplicates have no effect."""
    target = balances_table(lake)
    payments = clean_stream(lake, TRANSACTIONS, target, trigger).filter(
        "event_date IS NOT NULL"
    )
    updates = build_postings(payments).selectExpr(
        "account",
        "new_balance AS balance",
        "event_date AS last_event",
        "id AS last_id",
        "is_dest AS _is_dest",
    )
    order_by = ["last_event", "last_id", "_is_dest", "balance"]
    return upsert_stream(updates, target, ["account"], order_by, trigger)
