"""Analytics queries computed from the bronze rows of a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.analytics import behaviour, charges, estimates, fraud_patterns
from tierflow.analytics.profiles import build_risk_profiles
from tierflow.landing.feeds import PARTNER_PAYMENTS
from tierflow.operators.joins import join_skewed
from tierflow.operators.sampling import stratified_sample
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.replay import Replay
from tierflow.plans.tiers import Tiers
from tierflow.storage.tables import AppendTable


def customer_risk_profiles(spark: SparkSession, input_path: str) -> DataFrame:
    """Summarise each current customer's payment behaviour and fraud history."""
    tiers = Tiers.recorded(spark, input_path)
    return build_risk_profiles(tiers.customers, tiers.payments, tiers.verdicts)


def velocity_features(spark: SparkSession, input_path: str) -> DataFrame:
    """Compute customer activity over the 1 hour and 24 hours before each payment."""
    payments = Tiers.recorded(spark, input_path).timed_payments
    return behaviour.with_velocity(
        payments.select("id", "customer_id", "event_date", "amount")
    )


def impossible_travel(spark: SparkSession, input_path: str) -> DataFrame:
    """Find consecutive payments by a customer that imply travel faster than 900 km/h."""
    tiers = Tiers.recorded(spark, input_path)
    return behaviour.find_impossible_travel(tiers.timed_payments, tiers.countries)


def pass_through_payments(spark: SparkSession, input_path: str) -> DataFrame:
    """Find incoming payments that are forwarded in full or almost in full within an hour."""
    return behaviour.find_pass_through_payments(
        Tiers.recorded(spark, input_path).timed_payments
    )


def duplicate_charges(
    spark: SparkSession, input_path: str, within: int = 600
) -> DataFrame:
    """Find internal or partner charges duplicated under a new id within minutes."""
    return charges.find_duplicate_charges(
        _union_bank_bookings(spark, input_path), within
    )


def recurring_payments(spark: SparkSession, input_path: str) -> DataFrame:
    """Find standing orders and subscriptions at both banks, with their next due dates."""
    return charges.find_recurring_series(_union_bank_bookings(spark, input_path))


def compromised_payees(spark: SparkSession, input_path: str) -> DataFrame:
    """Score payees by the share of customers whose first fraud came within a week of payment."""
    tiers = Tiers.recorded(spark, input_path)
    return fraud_patterns.find_points_of_compromise(
        tiers.timed_payments, tiers.verdicts
    )


def fraud_label_maturity(spark: SparkSession, input_path: str) -> DataFrame:
    """Return daily reported fraud counts and projected totals adjusted for reporting lag."""
    tiers = Tiers.recorded(spark, input_path)
    as_of = tiers.last_load(FRAUD_REPORTS)
    return fraud_patterns.estimate_label_maturity(
        tiers.timed_payments, tiers.copies(FRAUD_REPORTS), as_of
    )


def approx_active_customers(spark: SparkSession, input_path: str) -> DataFrame:
    """Estimate daily and trailing 7-day paying customers per country from stored sketches."""
    replay = Replay(spark, input_path)
    sketches = estimates.customer_sketches(replay.tiers.copies(TRANSACTIONS))
    table = replay.lake.table(AppendTable, "summaries", "customer_sketches")
    table.create(sketches.schema)
    table.append("recorded", sketches)
    return estimates.estimate_active_customers(table.read())


def approx_amount_quantiles(spark: SparkSession, input_path: str) -> DataFrame:
    """Estimate amount percentiles per kind and origin, for setting alert thresholds."""
    return estimates.estimate_amount_quantiles(
        Tiers.recorded(spark, input_path).payments
    )


def approx_heavy_payees(spark: SparkSession, input_path: str) -> DataFrame:
    """Find accounts that receive at least 0.2 percent of all payments."""
    return estimates.find_heavy_hitter_payees(
        Tiers.recorded(spark, input_path).payments
    )


def review_sample(spark: SparkSession, input_path: str, seed: int = 0) -> DataFrame:
    """Randomly sample 1 percent of unreviewed payments, stratified by kind, for manual review."""
    tiers = Tiers.recorded(spark, input_path)
    payments = tiers.copies(TRANSACTIONS).select("kind", "id").distinct()
    unreviewed = join_skewed(payments, tiers.verdicts, "id", "left_anti")
    return stratified_sample(unreviewed, ["kind"], one_in=100, seed=seed)


def _union_bank_bookings(spark: SparkSession, input_path: str) -> DataFrame:
    tiers = Tiers.recorded(spark, input_path)
    internal_bookings = tiers.latest(TRANSACTIONS).selectExpr("'ours' AS source", "*")
    partner_bookings = tiers.latest(PARTNER_PAYMENTS).selectExpr(
        "'partner' AS source", "*"
    )
    return internal_bookings.unionByName(partner_bookings, allowMissingColumns=True)
