"""Pipeline jobs that run end to end against a recording."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tierflow.functions.sql import exprs, literal
from tierflow.operators.audit_columns import CORRUPT_RECORD, LOAD_DATE
from tierflow.operators.cleaning import LENIENT, clean_and_deduplicate
from tierflow.operators.upsert import find_key_conflicts
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import (
    COUNTRIES,
    CUSTOMERS,
    FRAUD_REPORTS,
    PAYMENT_FEEDS,
    TRANSACTIONS,
)
from tierflow.plans.gold import GOLD_TABLE, build_gold, publish, read_gold
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.replay import Replay
from tierflow.plans.silver import (
    live_payments,
    load_silver,
    load_silver_transactions,
    rebuild_silver,
)
from tierflow.plans.tiers import Tiers
from tierflow.sources.feed import LoadDatePolicy, Feed
from tierflow.storage.catalog import preview, register, replace_table, table_name
from tierflow.storage.export import export_snapshot
from tierflow.storage.scratch import materialise

YEAR_END = date(2023, 12, 31)

_SIMULATED_FAILURE_MESSAGE = "Stopped by the recovery drill"


def bronze_countries(spark: SparkSession, recording: str) -> DataFrame:
    """Return the bronze countries table after one load per delivery."""
    return _replay_bronze(spark, recording, COUNTRIES)


def bronze_customers(spark: SparkSession, recording: str) -> DataFrame:
    """Return the bronze customers table after one load per delivery."""
    return _replay_bronze(spark, recording, CUSTOMERS)


def bronze_fraud_reports(spark: SparkSession, recording: str) -> DataFrame:
    """Return the bronze fraud reports table after one load per delivery."""
    return _replay_bronze(spark, recording, FRAUD_REPORTS)


def bronze_transactions(spark: SparkSession, recording: str) -> DataFrame:
    """Return the bronze payments table, including corrupt records, after one load per delivery."""
    return _replay_bronze(spark, recording, TRANSACTIONS, CORRUPT_RECORD)


def silver_countries(spark: SparkSession, recording: str) -> DataFrame:
    """Return the latest record for each country."""
    return _replay_dimension(spark, recording, COUNTRIES)


def silver_customers(spark: SparkSession, recording: str) -> DataFrame:
    """Return the latest record for each customer, ignoring redelivered versions."""
    return _replay_dimension(spark, recording, CUSTOMERS)


def upsert_with_reverts(spark: SparkSession, recording: str) -> DataFrame:
    """Return the latest record for each customer, allowing reverts to an earlier version."""
    return _replay_dimension(
        spark, recording, replace(CUSTOMERS, dating=LoadDatePolicy.EACH_LOAD)
    )


def upsert_key_conflicts(spark: SparkSession, recording: str) -> DataFrame:
    """Find customers with multiple versions in one load, which need a tie-breaker to resolve."""
    cleaned_df = Tiers.recorded(spark, recording).copies(CUSTOMERS)
    return find_key_conflicts(
        cleaned_df, [LOAD_DATE, *CUSTOMERS.keys], CUSTOMERS.order_by
    )


def clean_keeping_nulls(spark: SparkSession, recording: str) -> DataFrame:
    """Return all customer versions that pass the lenient rules, which require only a country."""
    return clean_and_deduplicate(
        Tiers.recorded(spark, recording).bronze(CUSTOMERS), LENIENT
    )


def silver_rebuild_new_column(spark: SparkSession, recording: str) -> DataFrame:
    """Rebuild silver customers with the risk tier column that a later delivery added to bronze."""
    replay = Replay(spark, recording)
    replay.load_deliveries(CUSTOMERS)
    load_silver(replay.lake, CUSTOMERS)
    rebuild_silver(replay.lake, CUSTOMERS, "risk_tier string")
    return replay.lake.silver(CUSTOMERS).read()


def silver_transactions(spark: SparkSession, recording: str) -> DataFrame:
    """Build silver payments with all fraud reports loaded into bronze beforehand."""
    replay = Replay(spark, recording)
    replay.restore_bronze(FRAUD_REPORTS)
    replay.in_two_runs(load_silver_transactions, TRANSACTIONS)
    return replay.lake.silver(TRANSACTIONS).read()


def silver_transactions_restart(
    spark: SparkSession, recording: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Build silver payments, recovering from a simulated failure between write and commit."""

    def fail_first_batch(batch_id: int) -> None:
        if batch_id == 0:
            raise InterruptedError(_SIMULATED_FAILURE_MESSAGE)

    def run_and_restart(lake: Lakehouse) -> None:
        try:
            load_silver_transactions(lake, after_write=fail_first_batch)
        except StreamingQueryException as exc:
            if _SIMULATED_FAILURE_MESSAGE not in str(exc):
                raise
            load_silver_transactions(lake)

    replay = Replay(spark, recording)
    replay.in_two_runs(run_and_restart, TRANSACTIONS, FRAUD_REPORTS, cutoff=cutoff)
    return replay.lake.silver(TRANSACTIONS).read()


def stream_landing_to_silver(
    spark: SparkSession, recording: str, interval: str = "250 milliseconds"
) -> DataFrame:
    """Build silver payments from files that land while the bronze and silver streams run."""
    replay = Replay(spark, recording)
    load_bronze(
        replay.lake, FRAUD_REPORTS, replay.source, replay.land_all(FRAUD_REPORTS)
    )
    replay.landing_folder(TRANSACTIONS).make_folder()
    with live_payments(replay.lake, replay.source, interval) as streams:
        for _ in replay.deliveries(TRANSACTIONS):
            streams.catch_up()
    return replay.lake.silver(TRANSACTIONS).read()


def wide_payments(spark: SparkSession, recording: str) -> DataFrame:
    """Return the gold rows as a single batch plan, without writing any tables."""
    return Tiers.recorded(spark, recording).gold


def gold_transactions(spark: SparkSession, recording: str) -> DataFrame:
    """Build the gold table from stored silver tables."""
    replay = Replay(spark, recording)
    replay.restore_silver()
    build_gold(spark, replay.lake.database)
    return read_gold(spark, replay.lake.database)


def publish_gold(
    spark: SparkSession, recording: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Publish an earlier gold snapshot, replace it with the current one and return the export."""
    replay = Replay(spark, recording)
    lake, tiers = replay.lake, replay.tiers
    for gold in (tiers.as_of(cutoff).gold, tiers.gold):
        replace_table(gold, lake.database, GOLD_TABLE)
        publish(spark, lake.database, lake.exports)
    return _read_published_gold(lake)


def gold_failed_refresh(
    spark: SparkSession, recording: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Simulate gold write and export failures, and return the totals readers see after each run."""
    replay = Replay(spark, recording)
    lake = replay.lake
    old = replay.tiers.as_of(cutoff).gold
    new = materialise(replay.tiers.gold)
    (max_id,) = new.selectExpr("coalesce(max(id), 0)").first()

    def inject_failure(df: DataFrame, should_fail: bool) -> DataFrame:
        error_expr = expr(
            f"if(id = {max_id}, raise_error('{_SIMULATED_FAILURE_MESSAGE}'), amount)"
        )
        return df.withColumn("amount", error_expr) if should_fail else df

    runs = [(old, None), (new, "gold"), (new, "export"), (new, None)]
    run_totals = []
    for run_no, (df, failing_step) in enumerate(runs, 1):
        try:
            replace_table(
                inject_failure(df, failing_step == "gold"), lake.database, GOLD_TABLE
            )
            gold = inject_failure(
                read_gold(spark, lake.database), failing_step == "export"
            )
            export_snapshot(gold, lake.exports, GOLD_TABLE)
        except (PySparkException, Py4JJavaError) as exc:
            if _SIMULATED_FAILURE_MESSAGE not in str(exc):
                raise
        outputs = {
            "gold": read_gold(spark, lake.database),
            "export": _read_published_gold(lake),
        }
        run_totals += [
            _totals_by_origin(outputs[target], run_no, target) for target in outputs
        ]
    return reduce(DataFrame.union, run_totals)


def table_preview(spark: SparkSession, recording: str) -> DataFrame:
    """Print the schema of the bronze payments table and return five rows."""
    replay = Replay(spark, recording)
    database = replay.lake.database
    table = TRANSACTIONS.table_in("bronze")
    register(
        spark, table_name(database, table), replay.recording.path("raw_transactions")
    )
    return preview(spark, database, table)


def _replay_bronze(
    spark: SparkSession, recording: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    df = Replay(spark, recording).load_deliveries(feed)
    return df.selectExpr(*feed.declared_schema().names, *extra_cols, LOAD_DATE)


def _replay_dimension(spark: SparkSession, recording: str, feed: Feed) -> DataFrame:
    replay = Replay(spark, recording)
    replay.in_two_runs(partial(load_silver, feed=feed), feed)
    return replay.lake.silver(feed).read()


def _read_published_gold(lake: Lakehouse) -> DataFrame:
    return lake.spark.read.parquet(f"{lake.exports}/{GOLD_TABLE}")


def _totals_by_origin(gold: DataFrame, run_no: int, target: str) -> DataFrame:
    """Compute totals by origin country, materialised so later writes don't affect them."""
    agg_exprs = [
        "count(*) AS row_count",
        "count_if(is_fraud) AS fraud_rows",
        "sum(amount) AS amount_sum",
    ]
    by_origin = gold.groupBy("countryOrig").agg(*exprs(*agg_exprs))
    return materialise(
        by_origin.selectExpr(f"{run_no} AS run_no", f"'{target}' AS target", "*")
    )
