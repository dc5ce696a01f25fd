"""Inspection and ingestion queries that run on the files of a recording."""

from dataclasses import replace
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.sql import exprs
from tierflow.landing.feeds import INDICATORS, PARTNER_TRANSACTIONS
from tierflow.landing.inspection import (
    summarise_header_usage,
    inspect_folder,
    classify_header_drift,
    profile_json_keys,
)
from tierflow.operators.audit_columns import (
    BATCH_NO,
    MALFORMED,
    SOURCE_FILE,
    with_load_date,
)
from tierflow.operators.cleaning import clean_and_deduplicate, drop_corrupt
from tierflow.operators.schemas import as_schema, build_string_schema, conform_to_schema
from tierflow.plans.bronze import load_bronze, build_load_log
from tierflow.plans.feeds import COUNTRIES, CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.replay import Replay
from tierflow.plans.silver import load_silver, with_balance_changes
from tierflow.sources.csv_files import query_in_place
from tierflow.sources.feed import Feed
from tierflow.sources.json_files import read_lines
from tierflow.sources.recording import Recording, build_original_file_exprs
from tierflow.streaming.runner import Trigger

CSV_FEEDS = (COUNTRIES, CUSTOMERS, FRAUD_REPORTS, PARTNER_TRANSACTIONS, INDICATORS)


def csv_schema_inference(spark: SparkSession, recording: str) -> DataFrame:
    """Return the column names and types inferred from each CSV feed's files."""
    replay = Replay(spark, recording)
    replay.land_all(*CSV_FEEDS)
    inferred_columns = []
    for feed in CSV_FEEDS:
        schema = feed.format.infer_schema(spark, replay.landing_folder(feed).uri)
        for ordinal, column in enumerate(schema, 1):
            inferred_columns.append(
                (feed.name, ordinal, column.name, column.dataType.simpleString())
            )
    return spark.createDataFrame(
        inferred_columns,
        "feed string, ordinal int, column_name string, data_type string",
    )


def json_schema_inference(spark: SparkSession, recording: str) -> DataFrame:
    """Return the keys of the landed payment files, with inferred types and non-null counts."""
    return profile_json_keys(
        read_lines(spark.read, _land_feed_files(spark, recording, TRANSACTIONS))
    )


def csv_header_drift(spark: SparkSession, recording: str) -> DataFrame:
    """Classify each distinct CSV header against the first header of its feed."""
    archive = Recording(spark, recording)
    usage_dfs = [
        summarise_header_usage(archive.landing(feed.name), feed.name, feed.format)
        for feed in CSV_FEEDS
    ]
    return classify_header_drift(reduce(DataFrame.unionByName, usage_dfs))


def landing_folder_inspection(spark: SparkSession, recording: str) -> DataFrame:
    """Report each landed file's header drift and short, long, marker and corrupt record counts."""
    replay = Replay(spark, recording)
    feeds = (*CSV_FEEDS, TRANSACTIONS)
    replay.land_all(*feeds)
    report_dfs = [
        inspect_folder(spark, replay.landing_folder(feed).uri, feed.format).selectExpr(
            f"'{feed.name}' AS feed",
            *build_original_file_exprs(SOURCE_FILE),
            f"* EXCEPT ({SOURCE_FILE})",
        )
        for feed in feeds
    ]
    return reduce(DataFrame.union, report_dfs)


def raw_csv_query(spark: SparkSession, recording: str) -> DataFrame:
    """Query the landed fraud reports in place as three string columns, including header rows."""
    return query_in_place(
        spark, _land_feed_files(spark, recording, FRAUD_REPORTS), fields=3
    )


def raw_json_query(spark: SparkSession, recording: str) -> DataFrame:
    """Return row count, distinct customers and total amount per payment kind, before cleaning."""
    raw_df = TRANSACTIONS.format.query_in_place(
        spark, _land_feed_files(spark, recording, TRANSACTIONS)
    )
    payments_df = conform_to_schema(
        drop_corrupt(raw_df), "kind string, customer_id bigint, amount double"
    )
    return payments_df.groupBy("kind").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT customer_id) AS customers",
            "sum(amount) AS amount_sum",
        )
    )


def csv_schema_growth(spark: SparkSession, recording: str) -> DataFrame:
    """Return bronze customers, including the ``risk_tier`` column added by later deliveries."""
    bronze_df = Replay(spark, recording).load_deliveries(CUSTOMERS)
    return conform_to_schema(
        bronze_df, "id bigint, status string, risk_tier string, ingestion_date date"
    )


def json_schema_growth(spark: SparkSession, recording: str) -> DataFrame:
    """Return bronze payments with two fields that are added and change type across deliveries."""
    inferred_feed = replace(TRANSACTIONS, schema=None)
    bronze_df = drop_corrupt(Replay(spark, recording).load_deliveries(inferred_feed))
    return conform_to_schema(
        bronze_df, "id bigint, fee_local double, terminal string, ingestion_date date"
    )


def csv_declared_schema_load(spark: SparkSession, recording: str) -> DataFrame:
    """Load bronze partner transactions with their declared schema, flagging malformed records."""
    bronze_df = Replay(spark, recording).load_deliveries(PARTNER_TRANSACTIONS)
    return bronze_df.withColumnRenamed(MALFORMED, "malformed")


def text_balance_deltas(spark: SparkSession, recording: str) -> DataFrame:
    """Clean partner transactions as string columns and add balance changes where computable."""
    feed = PARTNER_TRANSACTIONS
    csv = replace(feed.format, flag_malformed=False)
    schema = build_string_schema(feed.declared_schema().names)
    raw_df = csv.read(spark.read, _land_feed_files(spark, recording, feed), schema)
    return with_balance_changes(clean_and_deduplicate(raw_df))


def json_nested_cleaning(spark: SparkSession, recording: str) -> DataFrame:
    """Clean landed payments. Device and tags affect deduplication but never invalidate a row."""
    nested_ddl = "device struct<channel: string, trusted: boolean>, tags array<string>"
    schema = as_schema(f"{TRANSACTIONS.schema}, {nested_ddl}")
    raw_df = TRANSACTIONS.format.read(
        spark.read, _land_feed_files(spark, recording, TRANSACTIONS), schema
    )
    # A null device and one with all-null fields flatten identically, so treat them as duplicates.
    device_expr = "struct(device.channel, device.trusted) AS device"
    return clean_and_deduplicate(
        raw_df.selectExpr("* EXCEPT (device)", device_expr)
    ).selectExpr(
        "* EXCEPT (device, tags)",
        "device.channel AS device_channel",
        "device.trusted AS device_trusted",
        "tags",
    )


def bronze_indicators(spark: SparkSession, recording: str) -> DataFrame:
    """Return bronze indicators after one load per delivery, with column names from the header."""
    bronze_df = Replay(spark, recording).load_deliveries(INDICATORS)
    return conform_to_schema(bronze_df, with_load_date(INDICATORS.pinned_types()))


def silver_indicators(spark: SparkSession, recording: str) -> DataFrame:
    """Return indicators without marker rows or duplicates. Rows with empty fields are retained."""
    replay = Replay(spark, recording)
    replay.load_deliveries(INDICATORS)
    silver_table = replay.lake.silver(INDICATORS)
    silver_table.pin_input(INDICATORS.name, INDICATORS.pinned_types())
    load_silver(replay.lake, INDICATORS)
    return silver_table.read()


def rate_limited_backfill(
    spark: SparkSession, recording: str, max_files: int | None = None
) -> DataFrame:
    """Backfill payment files, by default a quarter per batch, and return the load log."""
    replay = Replay(spark, recording)
    feed = replace(TRANSACTIONS, evolve=False, trace_files=True)
    if max_files is None:
        files_df = (
            replay.recording.landing(feed.name)
            .select("file_name", "landed_on")
            .distinct()
        )
        max_files = ceil(files_df.count() / 4)
    load_date = replay.land_all(feed)
    load_bronze(
        replay.lake, feed, replay.source, load_date, Trigger(max_files=max_files)
    )
    return build_load_log(replay.lake.bronze(feed).read()).selectExpr(
        *build_original_file_exprs(SOURCE_FILE),
        "row_count",
        "corrupt_rows",
        f"{BATCH_NO} AS batch_no",
    )


def _land_feed_files(spark: SparkSession, recording: str, feed: Feed) -> str:
    """Land all of a feed's recorded files and return the landing folder URI."""
    replay = Replay(spark, recording)
    replay.land_all(feed)
    return replay.landing_folder(feed).uri
