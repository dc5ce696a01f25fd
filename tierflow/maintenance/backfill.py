"""Backfill late-arriving payments and fraud labels into tables partitioned by event day."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import exprs, quoted
from tierflow.functions.times import utc_day
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.cleaning import FIRST_DAY, deduplicate_with_first_day
from tierflow.operators.joins import repartition_with_salt, join_skewed, split_by_keys
from tierflow.operators.schemas import create_empty_df
from tierflow.operators.sifting import sift
from tierflow.operators.upsert import get_latest_per_key
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.storage.daily import DailyTable
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import batch_label
from tierflow.streaming.memory import PartitionedStateStore, hash_partition_expr
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch


def with_event_day(payments: DataFrame) -> DataFrame:
    return payments.selectExpr("*", f"{utc_day('event_date')} AS event_day")


def daily_payments_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "silver", "payments_by_day")


def append_daily_payments(lake: Lakehouse, payments: DataFrame) -> None:
    """Append cleaned payments not already in the table. Partitions with no new rows are untouched."""
    table = daily_payments_table(lake)
    df = with_event_day(payments)
    table.create(df.schema)
    table.append_missing(df)


def describe_daily_partitions(table_df: DataFrame) -> DataFrame:
    """Return the row count, total amount and file metadata checksum of each stored partition."""
    file_columns = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    file_stats = table_df.groupBy(
        *exprs("event_day", f"xxhash64({file_columns}) AS file")
    ).agg(*exprs("count(*) AS row_count", "sum(amount) AS amount_sum"))
    total_exprs = ["sum(row_count) AS row_count", "sum(amount_sum) AS amount_sum"]
    return file_stats.groupBy("event_day").agg(
        *exprs(*total_exprs, "bit_xor(file) AS files")
    )


def with_latest_verdict(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each payment to the latest fraud report for its id. Both inputs need ``FIRST_DAY``.

    ``backfilled`` is true when the report arrived on a later day than the payment.
    """
    latest_reports = get_latest_per_key(
        reports, ["id"], [FIRST_DAY, "report_date", "is_fraud"]
    )
    labelled_df = join_skewed(
        payments, latest_reports.withColumnRenamed(FIRST_DAY, "_reported"), "id", "left"
    )
    return labelled_df.selectExpr(
        "* EXCEPT (_reported)",
        f"coalesce(_reported > {FIRST_DAY}, false) AS backfilled",
    )


def verdicts_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "silver", "payments_with_verdicts")


def backfill_labels(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per cleaned payment with its latest fraud label, in any arrival order.

    Reports and each payment id's event days are kept in state, hash-partitioned by id. A batch looks
    up only its own ids, reads the daily partitions containing them, and writes those that change.
    Only payments with previously stored ids are compared with existing rows.
    """
    target = verdicts_table(lake)
    payments = with_event_day(clean_stream(lake, TRANSACTIONS, target, trigger))
    reports = clean_stream(lake, FRAUD_REPORTS, target, trigger)
    event_day_state = PartitionedStateStore(target, "days", "id bigint, event_day date")
    report_state = PartitionedStateStore(target, "reports", reports.schema)
    stored_columns = [quoted(name) for name in payments.columns if name != LOAD_DATE]
    partition_expr = hash_partition_expr("id")

    def label_payments(payments_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        return with_latest_verdict(
            deduplicate_with_first_day(repartition_with_salt(payments_df, "id")),
            deduplicate_with_first_day(reports_df),
        )

    def upsert_payments(
        payments_df: DataFrame,
        reports_df: DataFrame,
        existing_keys: DataFrame,
        write_label: str,
    ) -> None:
        candidates, _ = sift(
            target.read_days(target.days_in(existing_keys)), existing_keys, "id"
        )
        # Materialise first, or Spark would move the exact lookup ahead of the pre-filter.
        with stored_briefly(candidates) as candidates:
            existing_df, _ = split_by_keys(candidates, existing_keys, ["id"])
            existing_payments = existing_df.selectExpr(
                *stored_columns, f"{FIRST_DAY} AS {LOAD_DATE}"
            )
            possible_duplicates, new_payments = sift(payments_df, existing_keys, "id")
            relabelled_df = label_payments(
                existing_payments.unionByName(possible_duplicates), reports_df
            )
            target.exchange(
                write_label,
                existing_df,
                relabelled_df,
                label_payments(new_payments, reports_df),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(batch_df) as staged_df:
            batch_payments = staged_df.filter("payment IS NOT NULL").select("payment.*")
            batch_reports = staged_df.filter("report IS NOT NULL").select("report.*")
            ids = staged_df.selectExpr(
                "coalesce(payment.id, report.id) AS id"
            ).selectExpr("id", partition_expr)
            all_reports = report_state.recall(batch_id, ids, ["id"]).unionByName(
                batch_reports
            )
            with stored_briefly(
                event_day_state.recall(batch_id, ids, ["id"])
            ) as existing_keys:
                upsert_payments(
                    batch_payments, all_reports, existing_keys, batch_label(batch_id)
                )
            event_day_state.remember(
                batch_id,
                batch_payments.selectExpr("id", "event_day", partition_expr).distinct(),
            )
            report_state.remember(
                batch_id, batch_reports.selectExpr("*", partition_expr).distinct()
            )

    empty_inputs = (
        create_empty_df(lake.spark, stream.schema) for stream in (payments, reports)
    )
    target.create(label_payments(*empty_inputs).schema)
    combined_stream = payments.selectExpr("struct(*) AS payment").unionByName(
        reports.selectExpr("struct(*) AS report"), allowMissingColumns=True
    )
    return for_each_batch(combined_stream, target, process_batch, trigger)
