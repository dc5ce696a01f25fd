from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import add_to_bronze, day, create_df, payment, report
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from tierflow.maintenance.backfill import backfill_labels, verdicts_table
from tierflow.maintenance.erasure import CustomerData, erase_customers
from tierflow.maintenance.queries import daily_table_compaction
from tierflow.maintenance.sharing import export_by_country
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.tiers import Tiers
from tierflow.storage.daily import DailyTable


def test_erasure_resumes_after_payments_are_already_deleted(spark, lake, monkeypatch):
    def create_table(name, schema, *rows):
        table = lake.table(DailyTable, "copies", name)
        df = create_df(spark, f"{schema}, event_day date", *rows)
        table.create(df.schema)
        table.append(df)
        return table

    payments = [(10, 1, day(0)), (None, 1, None), (20, 2, None)]
    data = CustomerData(
        create_table(
            "people", "id int", (1, day(0)), (1, day(1)), (2, day(1)), (None, day(1))
        ),
        create_table("payments", "id int, customer_id int", *payments),
        create_table("reports", "id int", (10, day(2)), (20, day(2)), (None, day(2))),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(data.fraud_reports, "replace_days", None)
        erase_customers(lake, "first", data.customers.read().filter("id = 1"), data)
    audit_df = erase_customers(
        lake, "first", data.customers.read().filter("id = 1"), data
    )

    assert collect_sorted_rows(audit_df) == [
        ("payments", 3, 2, 1),
        ("people", 4, 2, 2),
        ("reports", 3, 1, 2),
    ]
    files = Path(lake.storage, "copies").rglob("*.parquet")
    remaining_ids = {
        value
        for file in files
        for value in pq.ParquetFile(file).read()["id"].to_pylist()
    }
    assert remaining_ids == {2, 20, None}


def test_export_partitions_by_country_and_masks_pii(spark, recording, tmp_path):
    gold_df = Tiers.recorded(spark, recording).gold
    # Dummy secret, used only in this test.
    exported_df = export_by_country(gold_df, str(tmp_path), "it's \\ ${env:HOME}")
    assert not {"customer_id", "full_name", "email", "address", "memo"} & set(
        exported_df.columns
    )
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) > 1
    for file in files:
        table = pq.ParquetFile(file).read()
        assert table.column_names == exported_df.columns
        assert {f"origin={code}" for code in table["countryOrig"].to_pylist()} == {
            file.parent.name
        }
    customer_id = gold_df.first().customer_id
    token = sha256(f"it's \\ ${{env:HOME}}:{customer_id}".encode()).hexdigest()
    assert not exported_df.filter(f"customer_token = '{token}'").isEmpty()


def test_compaction_preserves_rows_and_leaves_one_file_per_small_partition(
    spark, awkward_recording
):
    partitions_sql = "SELECT event_day, row_count, 1 FROM partitioned_silver_table"
    expected = sql_rows(awkward_recording, "partitioned_silver_table", partitions_sql)
    assert_same_rows(
        collect_sorted_rows(daily_table_compaction(spark, awkward_recording)), expected
    )


def test_resumed_erasure_leaves_no_stale_data_after_next_erasure(
    spark, lake, monkeypatch
):
    tables = [
        lake.table(DailyTable, "copies", name)
        for name in ("people", "payments", "reports")
    ]
    schema = "id int, customer_id int, event_day date"
    for table in tables:
        table.create(create_df(spark, schema).schema)
    data = CustomerData(*tables)
    data.customers.append(
        create_df(spark, schema, *((n, None, day(0)) for n in (1, 2, 3)))
    )
    first_request_df, second_request_df = (
        create_df(spark, "id int", (n,)) for n in (1, 2)
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(data.customers, "_overwrite", None)
        erase_customers(lake, "first", first_request_df, data)
    erase_customers(lake, "first", first_request_df, data)
    audit_df = erase_customers(lake, "second", second_request_df, data)

    assert collect_sorted_rows(audit_df) == [
        ("payments", 0, 0, 0),
        ("people", 2, 1, 1),
        ("reports", 0, 0, 0),
    ]
    files = Path(lake.storage, "copies").rglob("*.parquet")
    assert [pq.ParquetFile(file).read()["id"].to_pylist() for file in files] == [[3]]


def test_label_backfill_compares_only_previously_stored_payment_ids(lake, monkeypatch):
    compared_ids = []
    original_exchange = DailyTable.exchange

    def spy_exchange(table, label, old_df, new_df, *args):
        compared_ids.append(sorted(row.id for row in new_df.collect()))
        original_exchange(table, label, old_df, new_df, *args)

    monkeypatch.setattr(DailyTable, "exchange", spy_exchange)
    batches = [
        (
            [payment(1), payment(2), payment(2), payment(3)],
            [report(4, 1), report(4, 1)],
        ),
        ([payment(2), payment(2, amount=5.0), payment(4), payment(4)], [report(1, 1)]),
    ]
    for load_day, (payments, reports) in enumerate(batches):
        add_to_bronze(lake, TRANSACTIONS, load_day, *payments)
        add_to_bronze(lake, FRAUD_REPORTS, load_day, *reports)
        backfill_labels(lake)
    verdicts_df = verdicts_table(lake).read().select("id", "is_fraud", "backfilled")
    assert collect_sorted_rows(verdicts_df) == [
        (1, 1, True),
        (2, None, False),
        (2, None, False),
        (3, None, False),
        (4, 1, False),
    ]
    assert compared_ids == [[], [1, 2, 2]]
