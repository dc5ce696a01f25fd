"""Audit the silver and gold joins for dropped and duplicated payments.

The audits count each payment's matches instead of running the joins, so they stay cheap even
when the joins have a large fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierflow.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from tierflow.functions.sql import exprs
from tierflow.functions.text import ascii_lower
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.cleaning import FIRST_DAY
from tierflow.operators.joins import join_skewed
from tierflow.operators.multisets import repeat_rows
from tierflow.operators.schemas import conform_to_schema


def count_matches(
    payments: DataFrame, reports: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add per-lookup match counts and expected silver and gold row counts to cleaned payments."""
    lookups = {
        "reports": ("id", reports, "id"),
        "customers": ("customer_id", customers, "id"),
        "origins": ("countryOrig", countries, "alpha3_code"),
        "destinations": ("countryDest", countries, "alpha3_code"),
    }
    for name, (key, lookup_df, lookup_key) in lookups.items():
        grouped = lookup_df.selectExpr(f"{lookup_key} AS {key}").groupBy(key)
        payments = join_skewed(
            payments, grouped.agg(*exprs(f"count(*) AS {name}")), key, "left"
        )
    return payments.fillna(0, list(lookups)).selectExpr(
        "*",
        "greatest(reports, 1) AS silver_rows",
        "silver_rows * customers * origins * destinations AS gold_rows",
    )


def with_stored_counts(
    match_counts: DataFrame, schema: StructType, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Replace each payment's expected row counts with the actual counts in silver and gold.

    Payments are compared on all columns in ``schema``, so one whose country code was corrected
    still counts as an orphan.
    """
    hash_exprs = fingerprint(schema)
    match_counts = match_counts.selectExpr(
        "* EXCEPT (silver_rows, gold_rows)", *hash_exprs
    )
    for name, df in (("silver_rows", silver), ("gold_rows", gold)):
        counts = (
            conform_to_schema(df, schema)
            .groupBy(*exprs(*hash_exprs))
            .agg(*exprs(f"count(*) AS {name}"))
        )
        match_counts = match_counts.join(
            counts, list(FINGERPRINT_COLUMNS), "left"
        ).fillna(0, name)
    return match_counts.drop(*FINGERPRINT_COLUMNS)


def find_orphans(match_counts: DataFrame) -> DataFrame:
    """Find silver rows missing from gold and flag the lookups that failed."""
    orphans = match_counts.filter("gold_rows = 0").selectExpr(
        "id",
        "customer_id",
        "countryOrig",
        "countryDest",
        "amount",
        "customers = 0 AS missing_customer",
        "origins = 0 AS missing_origin",
        "destinations = 0 AS missing_destination",
        "silver_rows",
    )
    return repeat_rows(orphans, "silver_rows")


def find_fanouts(match_counts: DataFrame) -> DataFrame:
    """Find payment ids with multiple gold rows and report the three possible causes."""
    stats_by_id = match_counts.groupBy("id").agg(
        *exprs(
            "sum(gold_rows) AS gold_rows",
            "sum(gold_rows * amount) AS gold_amount",
            "count(*) AS transaction_versions",
            "max(reports) AS report_versions",
            "any(gold_rows > 0 AND origins * destinations > 1) AS shared_code",
        )
    )
    return stats_by_id.filter("gold_rows > 1")


def reconcile(bronze: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Total rows and amounts per tier and load date. Cleaned payments use their first load date."""
    bronze_metrics = bronze.selectExpr(
        LOAD_DATE, "1L AS bronze_rows", "nanvl(amount, 0D) AS bronze_amount"
    )
    downstream_metrics = match_counts.selectExpr(
        f"{FIRST_DAY} AS {LOAD_DATE}",
        "1L AS clean_rows",
        "amount AS clean_amount",
        "silver_rows",
        "silver_rows * amount AS silver_amount",
        "if(gold_rows = 0, silver_rows, 0) AS orphan_rows",
        "gold_rows",
        "gold_rows * amount AS gold_amount",
    )
    metrics = bronze_metrics.unionByName(downstream_metrics, allowMissingColumns=True)
    agg_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns[1:]]
    return metrics.groupBy(LOAD_DATE).agg(*exprs(*agg_exprs))


def find_unknown_codes(payments: DataFrame, countries: DataFrame) -> DataFrame:
    """Find unmatched country codes, with the affected payment totals and a suggested correction.

    ``suggestion`` is the known code that differs only in case and surrounding spaces, if any.
    """
    unpivot_expr = (
        "stack(2, 'origin', countryOrig, 'destination', countryDest) AS (side, code)"
    )
    grouped = payments.selectExpr("amount", unpivot_expr).groupBy("side", "code")
    totals = grouped.agg(
        *exprs("count(*) AS payment_count", "sum(amount) AS amount_sum")
    )
    known_codes = countries.selectExpr("alpha3_code AS code")
    normalised_expr = f"{ascii_lower('trim(code)')} AS folded"
    suggestions = known_codes.groupBy(*exprs(normalised_expr)).agg(
        *exprs("min(code) AS suggestion")
    )
    unknown_codes = totals.join(known_codes, "code", "left_anti").selectExpr(
        "*", normalised_expr
    )
    return unknown_codes.join(suggestions, "folded", "left").drop("folded")


def audit_reports(reports: DataFrame, payments: DataFrame) -> DataFrame:
    """Find ids whose fraud reports conflict, match no payment or were loaded after the payment.

    ``reports`` must be deduplicated and include the first load date. ``payments`` must include the
    load date and may contain duplicates.
    """
    report_stats = reports.groupBy("id").agg(
        *exprs(
            "count(*) AS report_count",
            "any(is_fraud = 0) AND any(is_fraud != 0) AS conflicting",
            f"max({FIRST_DAY}) AS last_reported",
        )
    )
    first_loads = payments.groupBy("id").agg(*exprs(f"min({LOAD_DATE}) AS first_paid"))
    flagged_df = report_stats.join(first_loads, "id", "left").selectExpr(
        "id",
        "report_count",
        "conflicting",
        "first_paid IS NULL AS unmatched",
        "coalesce(last_reported > first_paid, false) AS late",
    )
    return flagged_df.filter("conflicting OR unmatched OR late")
