"""Queries that run each network analysis on a recording's bronze data."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.networks import accounts, identities
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.tiers import Tiers


def fraud_rings(spark: SparkSession, recording: str) -> DataFrame:
    """Find groups of accounts linked directly or transitively by fraudulent transfers."""
    return accounts.find_fraud_rings(
        _flagged_transfers(Tiers.recorded(spark, recording))
    )


def fraud_funds_trace(spark: SparkSession, recording: str) -> DataFrame:
    """Find every account that fraudulent funds could have reached, and when."""
    return accounts.trace_funds(_flagged_transfers(Tiers.recorded(spark, recording)))


def account_rank(spark: SparkSession, recording: str) -> DataFrame:
    """Score accounts by PageRank to show where transferred funds tend to accumulate."""
    return accounts.rank_accounts(
        accounts.build_transfer_edges(Tiers.recorded(spark, recording).payments)
    )


def account_communities(spark: SparkSession, recording: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer money among themselves."""
    # Duplicate edges are ignored, so the input needs no deduplication.
    payments = Tiers.recorded(spark, recording).copies(TRANSACTIONS)
    return accounts.detect_communities(accounts.build_transfer_edges(payments))


def customer_identity_clusters(spark: SparkSession, recording: str) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared email or address."""
    return identities.find_identity_clusters(Tiers.recorded(spark, recording).customers)


def similar_customers(spark: SparkSession, recording: str) -> DataFrame:
    """Find customer pairs with near-duplicate names and addresses."""
    return identities.find_similar_customers(Tiers.recorded(spark, recording).customers)


def _flagged_transfers(tiers: Tiers) -> DataFrame:
    return accounts.with_fraud_flag(
        accounts.build_transfer_edges(tiers.payments), tiers.verdicts
    )
