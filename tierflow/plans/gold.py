"""Build and publish the denormalised gold payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tierflow.functions.names import check_name_collisions
from tierflow.functions.sql import quoted
from tierflow.operators.joins import join_skewed
from tierflow.plans.feeds import PAYMENT_FEEDS, PaymentFeeds
from tierflow.storage.catalog import recover_table, replace_table, table_name
from tierflow.storage.export import export_snapshot

GOLD_TABLE = "gold_aggregated_transactions"
FIXES_TABLE = "gold_country_fixes"


def enrich_payments(
    payments: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich silver payments with customer, origin and destination data and a boolean fraud flag.

    Uses inner joins, so payments with an unknown customer or country are dropped, and a duplicate
    country code duplicates the payment. :mod:`tierflow.quality.lookups` reports both cases.
    """
    origins = _alias_country_columns(countries, "Orig")
    destinations = _alias_country_columns(countries, "Dest")
    leading_cols = [
        c
        for c in payments.columns
        if c not in ("countryOrig", "countryDest", "is_fraud")
    ]
    leading_cols += [c for c in customers.columns if c != "id"]
    country_cols = origins.columns + destinations.columns
    check_name_collisions([*leading_cols, "is_fraud", *country_cols])

    # Only the customer join needs a shuffle at scale, so run it first while rows are still narrow.
    enriched = join_skewed(
        payments, customers.withColumnRenamed("id", "customer_id"), "customer_id"
    )
    enriched = join_skewed(
        join_skewed(enriched, origins, "countryOrig"), destinations, "countryDest"
    )
    fraud_flag = "coalesce(try_cast(is_fraud AS boolean), false) AS is_fraud"
    return enriched.selectExpr(*map(quoted, leading_cols), fraud_flag, *country_cols)


def with_fixed_codes(
    payments: DataFrame, countries: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Map unknown country codes from ``wrong_code`` to ``right_code``, without chaining fixes.

    Adds a ``repaired`` column that flags the corrected payments.
    """
    known_codes = countries.selectExpr("alpha3_code AS wrong_code")
    applicable_fixes = fixes.join(known_codes, "wrong_code", "left_anti").select(
        "wrong_code", "right_code"
    )
    payments = payments.selectExpr("*", "false AS repaired")
    for code_col in ("countryOrig", "countryDest"):
        updates = {
            code_col: coalesce("_fix", code_col),
            "repaired": expr("repaired OR _fix IS NOT NULL"),
        }
        with_fix = join_skewed(
            payments, applicable_fixes.toDF(code_col, "_fix"), code_col, "left"
        )
        payments = with_fix.withColumns(updates).drop("_fix")
    return payments


def build_gold(
    spark: SparkSession,
    database: str,
    base_path: str | None = None,
    feeds: PaymentFeeds = PAYMENT_FEEDS,
    skip_if_current: bool = False,
) -> None:
    """Rebuild the gold table from the current contents of the three silver tables.

    The table is stored under ``base_path``, which defaults to the database location. If a country
    fixes table exists there, the fixes are applied and ``repaired`` is added as the last column.
    """
    payments, customers, countries = (
        spark.table(table_name(database, feed.table_in("silver")))
        for feed in (feeds.transactions, feeds.customers, feeds.countries)
    )
    fixes = recover_table(spark, database, FIXES_TABLE, base_path)
    if fixes is None:
        gold_df = enrich_payments(payments, customers, countries)
    else:
        gold_df = enrich_payments(
            with_fixed_codes(payments, countries, fixes), customers, countries
        )
        gold_df = gold_df.selectExpr("* EXCEPT (repaired)", "repaired")
    replace_table(gold_df, database, GOLD_TABLE, base_path, skip_if_current)


def read_gold(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(table_name(database, GOLD_TABLE))


def publish(
    spark: SparkSession, database: str, destination: str, skip_if_current: bool = False
) -> str:
    """Replace the gold snapshot under ``destination`` and return the path to read it from."""
    gold_df = read_gold(spark, database)
    return export_snapshot(
        gold_df, destination, GOLD_TABLE, unless_current=skip_if_current
    )


def _alias_country_columns(countries: DataFrame, role: str) -> DataFrame:
    return countries.selectExpr(
        f"alpha3_code AS country{role}",
        f"country AS country{role}_name",
        f"long_avg AS countryLong{role}_long",
        f"lat_avg AS countryLat{role}_lat",
    )
