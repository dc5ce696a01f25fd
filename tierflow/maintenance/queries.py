"""Queries that run each maintenance job on a recording's bronze data."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.sql import exprs
from tierflow.maintenance import backfill, compaction, history, sharing
from tierflow.maintenance.erasure import CustomerData, erase_customers
from tierflow.maintenance.repair import repair_gold
from tierflow.maintenance.rollback import rollback_load
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.plans.feeds import CUSTOMERS, FRAUD_REPORTS, PAYMENT_FEEDS, TRANSACTIONS
from tierflow.plans.gold import GOLD_TABLE, build_gold, read_gold
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.replay import Replay
from tierflow.plans.silver import load_silver
from tierflow.plans.tiers import Tiers
from tierflow.storage.catalog import register, table_name
from tierflow.storage.daily import DailyTable
from tierflow.storage.scratch import cut_lineage, materialise

NEW_YEAR = date(2024, 1, 1)
FIRST_WEEK_END = date(2024, 1, 7)


def customer_history(spark: SparkSession, recording: str) -> DataFrame:
    """Return every version of each customer with its validity period."""
    replay = Replay(spark, recording)
    replay.in_two_runs(partial(history.keep_history, feed=CUSTOMERS), CUSTOMERS)
    versions = history.history_table(replay.lake, CUSTOMERS).read()
    return versions.selectExpr("* EXCEPT (is_current)", "is_current")


def point_in_time_customers(spark: SparkSession, recording: str) -> DataFrame:
    """Join each payment to its customer's attributes as of the event date."""
    tiers = Tiers.recorded(spark, recording)
    versions = history.versions(
        tiers.copies(CUSTOMERS), CUSTOMERS.keys, CUSTOMERS.order_by
    )
    enriched_df = history.point_in_time_join(
        tiers.payments,
        versions.withColumnRenamed("id", "customer_id"),
        "customer_id",
        "event_date",
    )
    return enriched_df.select(
        "id",
        "customer_id",
        "event_date",
        "amount",
        "valid_from",
        "country",
        "credit",
        "status",
    )


def upsert_change_counts(spark: SparkSession, recording: str) -> DataFrame:
    """Count the customers that each load inserts, updates or leaves unchanged in silver."""
    tiers = Tiers.recorded(spark, recording)
    return history.count_changes(
        tiers.copies(CUSTOMERS), CUSTOMERS.keys, tiers.bronze(CUSTOMERS)
    )


def late_label_backfill(spark: SparkSession, recording: str) -> DataFrame:
    """Return cleaned, deduplicated payments with their latest fraud labels, including late ones."""
    replay = Replay(spark, recording)
    replay.in_two_runs(backfill.backfill_labels, TRANSACTIONS, FRAUD_REPORTS)
    labelled_df = backfill.verdicts_table(replay.lake).read()
    return labelled_df.select(
        "id", "amount", "event_date", "is_fraud", "report_date", "backfilled"
    )


def partitioned_silver_table(spark: SparkSession, recording: str) -> DataFrame:
    """Return daily payment counts and total amounts, reading the table via a second catalog name."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    backfill.append_daily_payments(lake, tiers.payments)
    table = backfill.daily_payments_table(lake)
    schema = table.stored_schema()
    table.create(schema)
    alias_name = table_name(lake.database, "daily_payments")
    register(spark, alias_name, table.data.uri, schema, [table.day])
    return backfill.describe_daily_partitions(spark.table(alias_name)).drop("files")


def late_partition_backfill(
    spark: SparkSession, recording: str, cutoff: date = FIRST_WEEK_END
) -> DataFrame:
    """Compare each daily payment partition before and after backfilling the later loads."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    table = backfill.daily_payments_table(lake)
    backfill.append_daily_payments(lake, tiers.as_of(cutoff).payments)
    before = cut_lineage(backfill.describe_daily_partitions(table.read())).alias(
        "before"
    )
    backfill.append_daily_payments(lake, tiers.after(cutoff).payments)
    after = backfill.describe_daily_partitions(table.read()).alias("after")
    return after.join(
        before, exprs("after.event_day <=> before.event_day"), "left"
    ).selectExpr(
        "after.event_day",
        "coalesce(before.row_count, 0) AS rows_before",
        "after.row_count AS rows_after",
        "after.amount_sum AS amount_after",
        "NOT after.files <=> before.files AS changed",
    )


def daily_table_compaction(
    spark: SparkSession, recording: str, cutoff: date = FIRST_WEEK_END
) -> DataFrame:
    """Return row and file counts per partition after backfilling late payments and compacting."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    for payments in (tiers.as_of(cutoff).payments, tiers.after(cutoff).payments):
        backfill.append_daily_payments(lake, payments)
    table = backfill.daily_payments_table(lake)
    compaction.compact(table, "after-backfill")
    return compaction.file_counts(table).select("event_day", "row_count", "files")


def customer_erasure(spark: SparkSession, recording: str) -> DataFrame:
    """Erase closed customers from copies of the bronze tables and return the audit row counts."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    table_copies = []
    for feed in (CUSTOMERS, TRANSACTIONS, FRAUD_REPORTS):
        table_copy = lake.table(DailyTable, "copies", f"raw_{feed.name}", day=LOAD_DATE)
        table_copy.create(tiers.bronze(feed).schema)
        table_copy.append(tiers.bronze(feed))
        table_copies.append(table_copy)
    closed_customers = tiers.customers.filter("status = 'closed'")
    return erase_customers(
        lake, "closed-customers", closed_customers, CustomerData(*table_copies)
    )


def orphan_repair(spark: SparkSession, recording: str) -> DataFrame:
    """Return the gold table after approved fixes restore payments with incorrect country codes."""
    replay = Replay(spark, recording)
    replay.restore_silver()
    build_gold(spark, replay.lake.database)
    repair_gold(replay.lake.database, replay.recording.table("country_code_fixes"))
    return read_gold(spark, replay.lake.database)


def partitioned_feed_upsert(
    spark: SparkSession, recording: str, cutoff: date = FIRST_WEEK_END
) -> DataFrame:
    """Return silver customers partitioned by country, each with its country after the first run."""
    replay = Replay(spark, recording)
    country_snapshots = []
    feed = replace(CUSTOMERS, partition_by=("country",))

    def load_and_snapshot(lake: Lakehouse) -> None:
        load_silver(lake, feed)
        country_snapshots.append(
            materialise(lake.silver(feed).read().select("id", "country"))
        )

    replay.in_two_runs(load_and_snapshot, feed, cutoff=cutoff)
    previous_countries = country_snapshots[0].withColumnRenamed(
        "country", "previous_country"
    )
    return replay.lake.silver(feed).read().join(previous_countries, "id", "left")


def gold_change_feed(
    spark: SparkSession, recording: str, since: date = FIRST_WEEK_END
) -> DataFrame:
    """Return the gold rows deleted or inserted since an earlier snapshot."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    payments = tiers.bronze(TRANSACTIONS)
    return sharing.export_changes(
        tiers.as_of(since).gold, tiers.gold, lake.exports, payments
    )


def masked_country_exports(
    spark: SparkSession, recording: str, secret: str = "example-secret"
) -> DataFrame:
    """Export gold by country and report the exported data. The default secret is only an example."""
    lake, tiers = _build_scratch_lakehouse(spark, recording)
    return sharing.export_by_country(tiers.gold, lake.exports, secret)


def _build_scratch_lakehouse(
    spark: SparkSession, recording: str
) -> tuple[Lakehouse, Tiers]:
    replay = Replay(spark, recording)
    return replay.lake, replay.tiers
