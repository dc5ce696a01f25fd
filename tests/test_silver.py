from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    add_to_bronze,
    customer,
    day,
    payment,
    report,
    feed_timestamp_at,
)
from tests.support import reset_catalog, collect_sorted_rows
from tierflow.errors import ColumnTypeChanged
from tierflow.landing.feeds import INDICATORS
from tierflow.operators.cleaning import LENIENT
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import CUSTOMERS, FRAUD_REPORTS, PAYMENT_FEEDS, TRANSACTIONS
from tierflow.plans.silver import (
    label_payments,
    live_payments,
    load_silver,
    load_silver_transactions,
    rebuild_silver,
)
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.feed import LoadDatePolicy, Feed
from tierflow.sources.json_files import JsonFormat

THINGS_FEED = Feed("things", CsvFormat(), schema="id int, v string", keys=("id",))


@pytest.mark.parametrize("one_run", [False, True])
@pytest.mark.parametrize(
    "dating, last", [(LoadDatePolicy.FIRST_LOAD, "a"), (LoadDatePolicy.EACH_LOAD, "b")]
)
def test_redelivered_version_is_applied_only_under_each_load_policy(
    lake, dating, last, one_run
):
    feed = replace(THINGS_FEED, dating=dating)
    for load_day, value in enumerate("bab"):
        add_to_bronze(lake, feed, load_day, {"id": 1, "v": value})
        if load_day == 2 or not one_run:
            reset_catalog(lake)
            load_silver(lake, feed)
    assert collect_sorted_rows(lake.silver(feed).read()) == [(1, last)]


def test_load_rejects_key_conflicts_without_ordering(lake):
    feed = replace(THINGS_FEED, dating=LoadDatePolicy.NONE)
    add_to_bronze(lake, feed, 0, {"id": 1, "v": "a"}, {"id": 1, "v": "a"})
    load_silver(lake, feed)
    add_to_bronze(
        lake, feed, 1, {"id": 1, "v": "b"}, {"id": 1, "v": "c"}, {"id": 2, "v": "d"}
    )
    with pytest.raises(StreamingQueryException, match="KeyConflict"):
        load_silver(lake, feed)
    assert collect_sorted_rows(lake.silver(feed).read()) == [(1, "a")]
    load_silver(lake, replace(feed, order_by=("v",)))
    assert collect_sorted_rows(lake.silver(feed).read()) == [(1, "c"), (2, "d")]


def test_late_reports_do_not_relabel_written_payments(lake):
    add_to_bronze(lake, FRAUD_REPORTS, 0, report(2, 0), report(2, 1), report(2, 1))
    add_to_bronze(lake, TRANSACTIONS, 0, payment(1, amount=0.0), payment(2))
    load_silver_transactions(lake)
    add_to_bronze(lake, FRAUD_REPORTS, 1, report(1, 1), report(3, 1))
    add_to_bronze(lake, TRANSACTIONS, 1, payment(1, amount=-0.0), payment(3))
    load_silver_transactions(lake)
    labels_df = lake.silver(TRANSACTIONS).read().select("id", "is_fraud")
    assert collect_sorted_rows(labels_df) == [(1, None), (2, 0), (2, 1), (3, 1)]


def test_deduplication_keeps_rows_differing_only_in_null_position(lake, landing):
    schema = "a string, b string, s struct<x: string, y: string>, tags array<string>"
    feed = Feed("things", JsonFormat(), schema=schema, cleaning=LENIENT)
    rows = [{"a": "v"}, {"b": "v"}, {"s": {"x": "v"}}, {"s": {"y": "v"}}]
    rows += [{"tags": []}, {"tags": [None]}]
    landing.json(feed, "a.json", *rows, *rows)
    load_bronze(lake, feed, landing.source)
    load_silver(lake, feed)
    assert lake.silver(feed).read().count() == len(rows)


def test_tag_row_stays_in_bronze_and_sparse_rows_reach_silver(lake, landing):
    rows = [f"M{n},,{n or ''}" for n in range(6)]
    landing.text(
        INDICATORS, "a.csv", "MEASURE (CODE),Remarks,Low", "#measure+key,,", *rows
    )
    for _ in range(2):
        load_bronze(lake, INDICATORS, landing.source)
        load_silver(lake, INDICATORS)
    assert lake.bronze(INDICATORS).read().select("MEASURE_CODE").count() == 7
    assert collect_sorted_rows(lake.silver(INDICATORS).read()) == [
        (f"M{n}", None, n) for n in range(6)
    ]


def test_new_silver_column_requires_rebuild_and_incremental_loads_resume(lake, landing):
    def ingest_customer(load_day, record):
        landing.csv(CUSTOMERS, f"{load_day}.csv", record)
        load_bronze(lake, CUSTOMERS, landing.source, day(load_day))
        load_silver(lake, CUSTOMERS)

    ingest_customer(0, customer(1))
    ingest_customer(1, customer(1) | {"risk (tier)": "high"})
    assert "risk_tier" not in lake.silver(CUSTOMERS).read().columns
    rebuild_silver(lake, CUSTOMERS, "risk_tier string")
    reset_catalog(lake)
    ingest_customer(2, customer(2))
    risk_tiers_df = lake.silver(CUSTOMERS).read().select("id", "risk_tier")
    assert collect_sorted_rows(risk_tiers_df) == [(1, "high"), (2, None)]


def test_type_widening_fails_silver_load_until_rebuild(lake, landing):
    feed = replace(THINGS_FEED, schema=None)
    landing.csv(feed, "a.csv", {"id": 1, "v": 1})
    load_bronze(lake, feed, landing.source)
    load_silver(lake, feed)
    landing.csv(feed, "b.csv", {"id": 2, "v": 2.5})
    load_bronze(lake, feed, landing.source)
    with pytest.raises(ColumnTypeChanged):
        load_silver(lake, feed)
    rebuild_silver(lake, feed)
    assert collect_sorted_rows(lake.silver(feed).read()) == [(1, 1.0), (2, 2.5)]


def test_live_streams_resume_and_propagate_failures(spark, lake, landing):
    add_to_bronze(lake, FRAUD_REPORTS, 0, report(1, 1))
    landing.json(TRANSACTIONS, "a.json", payment(1))
    with live_payments(lake, landing.source, "100 milliseconds") as streams:
        streams.catch_up()
    with pytest.raises(StreamingQueryException, match="ColumnClash"):
        with live_payments(lake, landing.source, "100 milliseconds") as streams:
            landing.json(TRANSACTIONS, "b.json", payment(1), payment(2))
            streams.catch_up()
            landing.json(TRANSACTIONS, "c.json", {"a b": 1, "a_b": 2})
            streams.wait()
    assert not spark.streams.active
    assert collect_sorted_rows(
        lake.silver(TRANSACTIONS).read().select("id", "is_fraud")
    ) == [(1, 1), (2, None)]


def test_micro_batch_updates_state_only_once(lake):
    add_to_bronze(lake, CUSTOMERS, 0, customer(1))
    add_to_bronze(lake, FRAUD_REPORTS, 0, report(1, 0))
    add_to_bronze(lake, TRANSACTIONS, 0, payment(1))
    (state_operator,) = load_silver(lake, CUSTOMERS).lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 1
    load_silver_transactions(lake)
    dedup_state_dir = lake.silver(TRANSACTIONS).folder / "memory" / "seen"
    assert lake.spark.read.parquet(dedup_state_dir.uri).count() == 1


def test_streams_preserve_session_config(spark, lake):
    add_to_bronze(lake, THINGS_FEED, 0, {"id": 1, "v": "a"})
    conf_before = spark.conf.getAll
    load_silver(lake, THINGS_FEED)
    assert spark.conf.getAll == conf_before


def test_inferred_feed_preserves_ordering_or_raises_key_conflict(lake, landing):
    feed = PAYMENT_FEEDS.inferred().customers
    latest_record = customer(
        1, status="active", last_activity_date=feed_timestamp_at(9)
    )
    landing.csv(feed, "a.csv", latest_record, customer(1, status="dormant"))
    load_bronze(lake, feed, landing.source)
    load_silver(lake, feed)
    assert collect_sorted_rows(lake.silver(feed).read().select("status")) == [
        ("active",)
    ]

    unordered_feed = replace(feed, name="people")
    landing.csv(
        unordered_feed,
        "a.csv",
        {"id": 1, "status": "active"},
        {"id": 1, "status": "closed"},
    )
    load_bronze(lake, unordered_feed, landing.source)
    with pytest.raises(StreamingQueryException, match="KeyConflict"):
        load_silver(lake, unordered_feed)


@pytest.mark.parametrize("keys", [("id",), ()])
def test_partitioning_preserves_rows_and_enables_partition_pruning(lake, keys):
    base_feed = replace(CUSTOMERS, keys=keys)
    partitioned_feed = replace(
        base_feed, name="by_country", partition_by=("country", "age_group")
    )
    codes = ["XAA", "xaa", "", " ", "004", "É/=%*~+", "__HIVE_DEFAULT_PARTITION__"]
    batches = [
        [customer(n, country=code) for n, code in enumerate(codes)],
        [customer(1), customer(9)],
    ]
    for load_day, batch in enumerate(batches):
        for feed in (base_feed, partitioned_feed):
            add_to_bronze(lake, feed, load_day, *batch)
            load_silver(lake, feed)
    table = lake.silver(partitioned_feed)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        lake.silver(base_feed).read()
    )
    for file in Path(table.data.uri, "by_country=-004").rglob("*.parquet"):
        file.write_text("made-up damage")
    assert collect_sorted_rows(table.read().filter("country = ''").select("id")) == [
        (2,)
    ]


def test_only_duplicate_or_reported_payments_are_joined_with_reports(lake, monkeypatch):
    joined_ids = set()

    def spy_label_payments(payments_df, reports_df):
        if not payments_df.isStreaming and not reports_df.isEmpty():
            joined_ids.update(row.id for row in payments_df.collect())
        return label_payments(payments_df, reports_df)

    monkeypatch.setattr("tierflow.plans.silver.label_payments", spy_label_payments)
    add_to_bronze(lake, FRAUD_REPORTS, 0, report(1, 0), report(1, 1), report(9, 1))
    payments = [payment(1), payment(2), payment(2), payment(3), payment(4, amount=-0.0)]
    add_to_bronze(lake, TRANSACTIONS, 0, *payments)
    load_silver_transactions(lake)
    silver_df = (
        lake.silver(TRANSACTIONS).read().selectExpr("id", "is_fraud", "string(amount)")
    )
    assert collect_sorted_rows(silver_df) == [
        (1, 0, "10.0"),
        (1, 1, "10.0"),
        (2, None, "10.0"),
        (3, None, "10.0"),
        (4, None, "0.0"),
    ]
    assert joined_ids == {1, 2}
