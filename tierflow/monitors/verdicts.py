"""Match payments to their fraud reports, regardless of arrival order.

Spark can't split a hot key in a stream-stream join. Instead, both sides are buffered in file-backed
state partitioned by day, and each batch is joined with the partitions in its time range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.hashing import row_hash
from tierflow.functions.times import DAY, seconds_between, time_bucket
from tierflow.monitors.inputs import read_timestamped_rows
from tierflow.operators.joins import join_skewed
from tierflow.operators.schemas import create_empty_df
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.storage.tables import AppendTable, batch_label
from tierflow.streaming.memory import (
    STATE_PARTITION,
    PartitionedStateStore,
    StreamDeduplicator,
    day_partition_expr,
)
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch

# The version is a row hash that distinguishes payments differing only in columns omitted here.
_PAYMENT_SCHEMA = (
    "id bigint, customer_id bigint, amount double, event_date timestamp, version bigint"
)


def match_reports(payments: DataFrame, reports: DataFrame, within: int) -> DataFrame:
    """Join payments to reports on id, where the report follows by 0 to ``within`` seconds."""
    delay = seconds_between("event_date", "report_date")
    payment_rows = payments.select("id", "customer_id", "amount", "event_date")
    report_rows = reports.select("id", "report_date", "is_fraud")
    matches = join_skewed(
        payment_rows, report_rows, "id", where=f"{delay} BETWEEN 0 AND {within}"
    )
    return matches.selectExpr("*", f"{delay} AS delay_seconds")


def matches_table(lake: Lakehouse) -> AppendTable:
    return lake.table(AppendTable, "monitors", "report_matches")


def track_matches(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW, within: int = 7 * DAY
) -> StreamingQuery:
    """Append each payment-report match exactly once, however late either side arrives."""
    target = matches_table(lake)
    payments = read_timestamped_rows(lake, TRANSACTIONS, "event_date", target, trigger)
    reports = read_timestamped_rows(lake, FRAUD_REPORTS, "report_date", target, trigger)
    deduplicator = StreamDeduplicator(target, payments.schema)
    payment_state = PartitionedStateStore(target, "payments", _PAYMENT_SCHEMA)
    report_state = PartitionedStateStore(target, "reports", reports.schema)

    def append_matches(batch: DataFrame, batch_id: int) -> None:
        batch_payments = batch.filter("payment IS NOT NULL").select("payment.*")
        batch_reports = batch.filter("report IS NOT NULL").select("report.*").distinct()
        reports_with_partition = batch_reports.selectExpr(
            "*", day_partition_expr("report_date")
        )
        new_reports = batch_reports.subtract(
            report_state.recall(batch_id, reports_with_partition, ["id"])
        )
        with deduplicator.unseen(batch_payments, batch_id) as new_payments:
            report_lookup_keys = _explode_day_partitions(
                new_payments, "event_date", 0, within
            )
            payment_lookup_keys = _explode_day_partitions(
                batch_reports, "report_date", -within, 0
            )
            candidate_reports = report_state.recall(
                batch_id, report_lookup_keys, ["id"]
            ).union(new_reports)
            buffered_payments = payment_state.recall(
                batch_id, payment_lookup_keys, ["id"]
            )
            matches = match_reports(new_payments, candidate_reports, within)
            late_matches = match_reports(buffered_payments, new_reports, within)
            target.append(batch_label(batch_id), matches.union(late_matches))
            state_exprs = [
                f"{row_hash(payments.schema)} AS version",
                day_partition_expr("event_date"),
            ]
            payment_state.remember(batch_id, new_payments.selectExpr("*", *state_exprs))
        report_state.remember(batch_id, reports_with_partition)

    empty_inputs = (
        create_empty_df(lake.spark, stream.schema) for stream in (payments, reports)
    )
    target.create(match_reports(*empty_inputs, within).schema)
    events = payments.selectExpr("struct(*) AS payment").unionByName(
        reports.selectExpr("struct(*) AS report"), allowMissingColumns=True
    )
    return for_each_batch(events, target, append_matches, trigger)


def _explode_day_partitions(
    df: DataFrame, time_col: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Pair each id with every day partition between two offsets, in seconds, from ``time_col``."""
    bounds = (
        time_bucket(f"{time_col} + INTERVAL {seconds} SECONDS", DAY)
        for seconds in (start_offset, end_offset)
    )
    return df.selectExpr(
        "id", f"explode(sequence({', '.join(bounds)})) AS {STATE_PARTITION}"
    )
