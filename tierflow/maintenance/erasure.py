"""Delete customers from stored tables, cascading to their payments and related fraud reports."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs, literal
from tierflow.operators.joins import join_skewed
from tierflow.plans.lakehouse import Lakehouse
from tierflow.storage.daily import DailyTable
from tierflow.storage.tables import AppendTable


@dataclass(frozen=True)
class CustomerData:
    """The tables that contain customer data."""

    customers: DailyTable
    transactions: DailyTable
    fraud_reports: DailyTable


def erase_customers(
    lake: Lakehouse, request_id: str, ids: DataFrame, tables: CustomerData
) -> DataFrame:
    """Erase the customers in the ``id`` column of ``ids`` and return audit row counts per table.

    Deleting payments removes the only link between their reports and the customer, so the keys to
    delete and the initial row counts are first persisted under ``request_id``. Call again with the
    same ``request_id`` to resume a run interrupted at any point.
    """

    def persist_snapshot(name: str, df: DataFrame) -> DataFrame:
        snapshot_table = lake.table(AppendTable, "erasure", f"erasure_{name}")
        snapshot_table.create(df.schema)
        snapshot_table.append(request_id, df)
        return snapshot_table.read_batch(request_id)

    customer_ids = persist_snapshot("customers", ids.select("id").distinct())
    payer_ids = customer_ids.withColumnRenamed("id", "customer_id")
    payments = join_skewed(
        tables.transactions.read(), payer_ids, "customer_id", "left_semi"
    )
    payment_ids = persist_snapshot("payments", payments.select("id").distinct())
    deletions = [
        (tables.customers, customer_ids),
        (tables.transactions, payer_ids),
        (tables.fraud_reports, payment_ids),
    ]
    counts_before = persist_snapshot(
        "counts", _union_all([_count_by_day(table, keys) for table, keys in deletions])
    )
    affected_partitions = (
        counts_before.filter("doomed > 0").select("table_name", "day").collect()
    )
    for table, keys in deletions:
        days = [day for name, day in affected_partitions if name == table.table]
        retained_df = join_skewed(
            table.read_days(days), keys, keys.columns, "left_anti"
        )
        table.replace_days(f"erasure-{request_id}", days, retained_df)

    counts_after = _union_all(
        [
            table.read().selectExpr(
                f"{literal(table.table)} AS table_name", "count(*) AS remaining"
            )
            for table, _ in deletions
        ]
    )
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *exprs(
                "coalesce(sum(stored), 0) AS rows_before",
                "coalesce(sum(doomed), 0) AS rows_removed",
                "sum(remaining) AS rows_after",
            )
        )
    )


def _count_by_day(table: DailyTable, keys: DataFrame) -> DataFrame:
    flagged_keys = keys.selectExpr("*", "true AS _doomed")
    flagged_df = join_skewed(table.read(), flagged_keys, keys.columns, "left")
    by_day = flagged_df.groupBy(
        *exprs(f"{literal(table.table)} AS table_name", f"{table.day} AS day")
    )
    return by_day.agg(*exprs("count(*) AS stored", "count(_doomed) AS doomed"))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
