"""Alert on an existing customer's first payment to a destination country."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import exprs
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.joins import join_skewed
from tierflow.operators.schemas import create_empty_df
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.storage.daily import DailyTable
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import batch_label
from tierflow.streaming.memory import (
    STATE_PARTITION,
    PartitionedStateStore,
    hash_partition_expr,
)
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch

_DESTINATION_SCHEMA = (
    f"customer_id bigint, countryDest string, {LOAD_DATE} date, amount double"
)


def get_first_seen_destinations(payments: DataFrame) -> DataFrame:
    """Return the earliest load date and that date's maximum amount per customer and destination.

    No deduplication is needed: a duplicate never precedes its original, so it has no effect.
    """
    first_seen_expr = f"min(struct({LOAD_DATE}, -amount AS rank, amount)) AS first"
    first_seen = payments.groupBy("customer_id", "countryDest").agg(
        *exprs(first_seen_expr)
    )
    return first_seen.select(
        "customer_id", "countryDest", f"first.{LOAD_DATE}", "first.amount"
    )


def build_destination_alerts(destinations: DataFrame) -> DataFrame:
    """Return new destinations for customers with ``known_destinations`` from an earlier date."""
    keys = ["customer_id", LOAD_DATE]
    running_total = f"sum(count) OVER (PARTITION BY customer_id ORDER BY {LOAD_DATE})"
    prior_counts = (
        destinations.groupBy(*keys)
        .count()
        .selectExpr(*keys, f"{running_total} - count AS known")
    )
    return join_skewed(destinations, prior_counts.filter("known > 0"), keys).selectExpr(
        "customer_id",
        "countryDest",
        f"{LOAD_DATE} AS first_seen",
        "known AS known_destinations",
        "amount AS max_amount",
    )


def alerts_table(lake: Lakehouse) -> DailyTable:
    return lake.table(
        DailyTable, "monitors", "new_destination_alerts", day="first_seen"
    )


def track_destinations(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each customer's destinations and alert on new ones after their first load date.

    There is at most one alert per customer and destination. It is updated if more rows arrive
    for the same or an earlier load date.
    """
    alerts = alerts_table(lake)
    state_store = PartitionedStateStore(alerts, "visits", _DESTINATION_SCHEMA)
    keys = ["customer_id"]
    partition_expr = hash_partition_expr(*keys)

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        with (
            stored_briefly(
                get_first_seen_destinations(batch).selectExpr("*", partition_expr)
            ) as incoming,
            stored_briefly(
                get_first_seen_destinations(
                    state_store.recall(batch_id, incoming, keys)
                )
            ) as existing,
            stored_briefly(
                get_first_seen_destinations(
                    existing.union(incoming.drop(STATE_PARTITION))
                )
            ) as merged,
        ):
            alerts.exchange(
                batch_label(batch_id),
                build_destination_alerts(existing),
                build_destination_alerts(merged),
            )
            state_store.remember(
                batch_id, merged.subtract(existing).selectExpr("*", partition_expr)
            )

    alerts.create(
        build_destination_alerts(
            create_empty_df(lake.spark, _DESTINATION_SCHEMA)
        ).schema
    )
    payments = clean_stream(lake, TRANSACTIONS, alerts, trigger)
    return for_each_batch(payments, alerts, update_alerts, trigger)
