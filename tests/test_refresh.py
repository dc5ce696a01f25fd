import pytest

from tests.builders import (
    add_to_bronze,
    clean_payments,
    customer,
    day,
    create_df,
    payment,
    report,
)
from tests.support import reset_catalog, collect_sorted_rows
from tierflow.cli import main
from tierflow.errors import ColumnClash
from tierflow.plans.feeds import COUNTRIES, CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.gold import GOLD_TABLE, enrich_payments
from tierflow.plans.queries import table_preview
from tierflow.plans.tiers import Tiers
from tierflow.quality.queries import tier_reconciliation

COUNTRY_LINES = (
    "country,alpha3 code,numeric code,lat (avg),long (avg)",
    "Aria,XAA,001,1.5,2.5",
    "Brel,XBB,002,3.5,4.5",
)


@pytest.fixture
def command(lake):
    """Return a CLI runner that resets the catalog before each command to simulate a new process."""

    def run(*args):
        if lake.spark.catalog.databaseExists(lake.database):
            reset_catalog(lake)
        main([*args, "--storage", lake.storage, "--database", lake.database])

    return run


def read_published_gold(lake):
    return lake.spark.read.parquet(f"{lake.exports}/{GOLD_TABLE}")


def test_gold_accepts_boolean_flags_and_reports_column_name_collisions(spark):
    payments_df = clean_payments(spark, payment(1, countryDest="XAA")).selectExpr(
        "*", "true is_fraud"
    )
    countries_df = create_df(spark, COUNTRIES.schema, ("Aria", "XAA", 1, 1.5, 2.5))
    gold_df = enrich_payments(
        payments_df, create_df(spark, "id int", (1,)), countries_df
    )
    assert collect_sorted_rows(gold_df.select("is_fraud", "countryLatOrig_lat")) == [
        (True, 1.5)
    ]
    with pytest.raises(ColumnClash, match="Memo"):
        enrich_payments(
            payments_df, create_df(spark, "id int, Memo string"), countries_df
        )


def test_refresh_handles_schema_drift_and_is_idempotent(lake, landing, command):
    record = {
        key: value
        for key, value in payment(7).items()
        if key not in ("memo", "event_date")
    }
    landing.text(COUNTRIES, "a.csv", *COUNTRY_LINES)
    landing.csv(CUSTOMERS, "a.csv", {"id": 1, "first name": "Ona"})
    landing.csv(FRAUD_REPORTS, "a.csv", {"is_fraud": 1, "id": 7})
    landing.json(TRANSACTIONS, "a.json", record | {"step": 3})
    for _ in range(2):
        command("refresh", "--source", landing.source, "--infer-schema")
        gold_df = read_published_gold(lake).select(
            "id", "step", "first_name", "is_fraud", "countryDest_name"
        )
        assert collect_sorted_rows(gold_df) == [(7, 3, "Ona", True, "Brel")]


def test_stages_run_as_separate_commands(lake, landing, command, capsys):
    landing.text(COUNTRIES, "a.csv", *COUNTRY_LINES)
    landing.csv(CUSTOMERS, "a.csv", customer(1))
    landing.csv(FRAUD_REPORTS, "a.csv", report(1, 1))
    landing.json(
        TRANSACTIONS, "a.json", payment(1), payment(2), payment(3, customer_id=9)
    )
    for feed in ("countries", "customers", "fraud_reports", "transactions"):
        command("bronze", feed, "--source", landing.source)
    for feed in ("countries", "customers", "transactions"):
        command("silver", feed)
    command("gold")
    command("publish")
    assert collect_sorted_rows(read_published_gold(lake).select("id", "is_fraud")) == [
        (1, True),
        (2, False),
    ]
    tiers = Tiers.stored(lake)
    assert (
        collect_sorted_rows(read_published_gold(lake))
        == collect_sorted_rows(tiers.expected.gold)
        == collect_sorted_rows(tiers.gold)
    )
    command("preview", GOLD_TABLE)
    assert "countryLatDest_lat: double" in capsys.readouterr().out


def test_follow_and_query_commands_run_on_live_lakehouse(
    spark, lake, command, capsys, tmp_path
):
    add_to_bronze(
        lake, TRANSACTIONS, 0, payment(1), payment(2, at=1, newBalanceOrig=77.25)
    )
    command("follow", "account-balances")
    command("preview", "account_balances")
    assert "77.25" in capsys.readouterr().out
    output_path = str(tmp_path / "mismatches")
    main(
        [
            "query",
            "balance_mismatches",
            "--input",
            lake.storage,
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path).select("id")) == [(2,)]


def test_preview_returns_five_complete_rows(spark, recording):
    source_df = spark.read.parquet(f"{recording}/raw_transactions.parquet")
    preview_df = table_preview(spark, recording)
    assert preview_df.count() == 5 and preview_df.exceptAll(source_df).isEmpty()


def land_all_feeds(landing, *payments):
    landing.text(COUNTRIES, "a.csv", *COUNTRY_LINES)
    landing.csv(CUSTOMERS, "a.csv", customer(1))
    landing.csv(FRAUD_REPORTS, "a.csv", report(1, 1))
    landing.json(TRANSACTIONS, "a.json", *payments)


def test_reconciliation_detects_stale_tables_and_refresh_skips_up_to_date_gold(
    lake, landing, command
):
    def get_tier_row_counts():
        counts_df = tier_reconciliation(lake.spark, lake.storage)
        return counts_df.groupBy().sum("clean_rows", "silver_rows", "gold_rows").first()

    land_all_feeds(landing, payment(1))
    for feed in ("transactions", "fraud_reports"):
        command("bronze", feed, "--source", landing.source)
    assert get_tier_row_counts() == (1, 0, 0)
    command("refresh", "--source", landing.source)
    gold_files = read_published_gold(lake).inputFiles()
    command("refresh", "--source", landing.source)
    assert read_published_gold(lake).inputFiles() == gold_files

    landing.json(TRANSACTIONS, "b.json", payment(2))
    command("bronze", "transactions", "--source", landing.source)
    assert get_tier_row_counts() == (2, 1, 1)
    command("silver", "transactions")
    assert get_tier_row_counts() == (2, 2, 1)


def test_repair_persists_across_refreshes(spark, lake, landing, command, tmp_path):
    land_all_feeds(landing, payment(1), payment(2, countryDest="xbb"))
    command("refresh", "--source", landing.source)
    schema = "wrong_code string, right_code string, approved boolean, decided_on date"
    decisions_df = create_df(
        spark, schema, ("xbb", "XBB", True, day(0)), ("XAA", "XBB", True, day(0))
    )
    decisions_df.write.parquet(str(tmp_path / "decisions"))
    command("repair", "--decisions", str(tmp_path / "decisions"))
    landing.json(TRANSACTIONS, "b.json", payment(3, countryOrig="xbb"))
    command("refresh", "--source", landing.source)
    gold_df = read_published_gold(lake).select("id", "countryOrig", "repaired")
    assert collect_sorted_rows(gold_df) == [
        (1, "XAA", False),
        (2, "XAA", True),
        (3, "XBB", True),
    ]


def test_inspect_command_reports_header_drift_sample_and_schema(spark, landing, capsys):
    landing.text(CUSTOMERS, "1.csv", "id;name", "1;Ona")
    feed_dir = landing.text(CUSTOMERS, "2.csv", "name;id", "Ona;1").parent
    main(["inspect", str(feed_dir), "--delimiter", ";", "--sample"])
    stdout = capsys.readouterr().out
    assert "reordered" in stdout and "1;Ona" in stdout and "name: string" in stdout
