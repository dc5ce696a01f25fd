"""Data quality audits that run on a recording's bronze rows or on a lakehouse's tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tierflow.landing.feeds import PARTNER_PAYMENTS
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.plans.feeds import FRAUD_REPORTS, PAYMENT_FEEDS, TRANSACTIONS
from tierflow.plans.replay import Replay
from tierflow.plans.tiers import StoredTiers, Tiers
from tierflow.quality import balances, lookups, partner, profiling
from tierflow.quality.quarantine import quarantine, quarantine_table


def transaction_quarantine(spark: SparkSession, recording: str) -> DataFrame:
    """Return every bronze payment row that cleaning rejects, with the reason."""
    replay = Replay(spark, recording)
    replay.in_two_runs(partial(quarantine, feed=TRANSACTIONS), TRANSACTIONS)
    rejected_df = quarantine_table(replay.lake, TRANSACTIONS).read()
    return rejected_df.select("id", LOAD_DATE, "reason", "bad_column")


def cleaning_funnel(spark: SparkSession, recording: str) -> DataFrame:
    """Count the rows that each cleaning rule removes, per feed and load date."""
    read_bronze = Tiers.recorded(spark, recording).bronze
    return _union_with_table_name(
        {
            feed.name: profiling.count_removals(read_bronze(feed), feed.cleaning)
            for feed in PAYMENT_FEEDS
        }
    )


def bronze_column_profile(spark: SparkSession, recording: str) -> DataFrame:
    """Profile every bronze column to show where the strict cleaning rules drop rows."""
    read_bronze = Tiers.recorded(spark, recording).bronze
    return _union_with_table_name(
        {
            feed.name: profiling.profile_columns(read_bronze(feed))
            for feed in PAYMENT_FEEDS
        }
    )


def feed_lateness(spark: SparkSession, recording: str) -> DataFrame:
    """Return the arrival lag of payments and reports in days, for tuning late-data thresholds."""
    tiers = Tiers.recorded(spark, recording)
    lags_by_feed = {
        feed.name: profiling.compute_arrival_lags(
            tiers.with_first_day(feed), time_column
        )
        for feed, time_column in (
            (TRANSACTIONS, "event_date"),
            (FRAUD_REPORTS, "report_date"),
        )
    }
    return profiling.with_cumulative_share(_union_with_table_name(lags_by_feed))


def gold_orphans(spark: SparkSession, recording: str) -> DataFrame:
    """Return the silver payments that gold's inner joins drop."""
    return lookups.find_orphans(
        _count_payment_matches(Tiers.recorded(spark, recording))
    )


def gold_fanout_audit(spark: SparkSession, recording: str) -> DataFrame:
    """Return the payments that appear more than once in gold and inflate its totals."""
    return lookups.find_fanouts(
        _count_payment_matches(Tiers.recorded(spark, recording))
    )


def tier_reconciliation(spark: SparkSession, recording: str) -> DataFrame:
    """Reconcile payment counts and amounts across bronze, silver and gold, per load date."""
    tiers = Tiers.recorded(spark, recording)
    return lookups.reconcile(tiers.bronze(TRANSACTIONS), _count_payment_matches(tiers))


def partner_reconciliation(spark: SparkSession, recording: str) -> DataFrame:
    """Reconcile our payments with the partner bank's, including mismatched and unmatched ones."""
    tiers = Tiers.recorded(spark, recording)
    return partner.reconcile_with_partner(
        tiers.latest(TRANSACTIONS), tiers.latest(PARTNER_PAYMENTS)
    )


def unknown_country_codes(spark: SparkSession, recording: str) -> DataFrame:
    """Return unknown country codes that exclude payments from gold, with suggested corrections."""
    tiers = Tiers.recorded(spark, recording)
    return lookups.find_unknown_codes(tiers.payments, tiers.countries)


def fraud_report_audit(spark: SparkSession, recording: str) -> DataFrame:
    """Return the fraud reports that conflict, match no payment or arrived too late."""
    tiers = Tiers.recorded(spark, recording)
    return lookups.audit_reports(
        tiers.with_first_day(FRAUD_REPORTS), tiers.copies(TRANSACTIONS)
    )


def balance_mismatches(spark: SparkSession, recording: str) -> DataFrame:
    """Return the payments whose balance changes don't match their amount."""
    return balances.mismatches(Tiers.recorded(spark, recording).payments)


def balance_chain_breaks(spark: SparkSession, recording: str) -> DataFrame:
    """Find gaps in each account's balance sequence, which indicate missing or altered payments."""
    return balances.find_chain_breaks(_read_timestamped_payments(spark, recording))


def account_closing_balances(spark: SparkSession, recording: str) -> DataFrame:
    """Return each account's end-of-day balances, for reconciling against statements."""
    return balances.compute_closing_balances(
        _read_timestamped_payments(spark, recording)
    )


def _read_timestamped_payments(spark: SparkSession, recording: str) -> DataFrame:
    # No need to deduplicate first: duplicates produce identical postings, which are counted once.
    return (
        Tiers.recorded(spark, recording)
        .copies(TRANSACTIONS)
        .filter("event_date IS NOT NULL")
    )


def _count_payment_matches(tiers: Tiers) -> DataFrame:
    payments_df = tiers.with_first_day(TRANSACTIONS)
    match_counts_df = lookups.count_matches(
        payments_df, tiers.reports, tiers.customers, tiers.countries
    )
    if not isinstance(tiers, StoredTiers):
        return match_counts_df
    stored_dfs = tiers.labelled_payments, tiers.gold
    return lookups.with_stored_counts(
        match_counts_df, tiers.payments.schema, *stored_dfs
    )


def _union_with_table_name(dfs_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.selectExpr(f"'raw_{feed}' AS table_name", "*")
        for feed, df in dfs_by_feed.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
