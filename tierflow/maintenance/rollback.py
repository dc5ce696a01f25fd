"""Roll back a bad daily load across all tiers."""

from datetime import date
from functools import partial

from tierflow.plans.feeds import PAYMENT_FEEDS, PaymentFeeds
from tierflow.plans.gold import build_gold, publish
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import load_silver_transactions, rebuild_silver


def rollback_load(
    lake: Lakehouse,
    load_date: date,
    destination: str | None = None,
    feeds: PaymentFeeds = PAYMENT_FEEDS,
) -> None:
    """Remove the bronze batches loaded on ``load_date``, rebuild silver and gold, and republish.

    Rows also loaded on another date are retained, and rows redelivered later are accepted.
    Silver is rebuilt from bronze, so payments are labelled using all remaining reports. A date with
    no rows is a no-op. Call again to complete an interrupted rollback.
    """
    log_dir = lake.folder("rollbacks", load_date.isoformat())

    def write_marker(status: str) -> None:
        (log_dir / f"{len(log_dir.children()):06d}-{status}").write_text("")

    batches = [
        (table, table.batches_loaded_on(load_date)) for table in map(lake.bronze, feeds)
    ]
    was_interrupted = max(log_dir.children(), default="").endswith("begun")
    if not was_interrupted and not any(labels for _, labels in batches):
        return
    write_marker("begun")
    for table, labels in batches:
        table.withdraw(load_date, labels)
    rebuild_silver(lake, feeds.countries)
    rebuild_silver(lake, feeds.customers)
    load_payments = partial(load_silver_transactions, reports=feeds.fraud_reports)
    rebuild_silver(lake, feeds.transactions, load=load_payments)
    build_gold(lake.spark, lake.database, lake.folder("gold").uri, feeds)
    publish(lake.spark, lake.database, destination or lake.exports)
    write_marker("done")
