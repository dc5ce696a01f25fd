"""Export the gold table to consumers as a change set or with PII masked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tierflow.functions.hashing import pseudonymise
from tierflow.functions.times import utc_day
from tierflow.operators.multisets import diff_snapshots
from tierflow.sources.files import RECURSIVE_READ_OPTIONS
from tierflow.storage.export import export_snapshot

_PAYMENTS_PER_TASK = 50_000
_HOT_KEY_FRACTION = 0.001


def export_changes(
    old: DataFrame, new: DataFrame, destination: str, payments: DataFrame | None = None
) -> DataFrame:
    """Export the deletes and inserts between two snapshots and return the exported rows.

    The underlying ``payments``, from any tier, are only used to plan how the diff is partitioned.
    """
    changes = diff_snapshots(
        old, new, *(() if payments is None else _plan_customer_partitioning(payments))
    )
    export_path = export_snapshot(changes, destination, "gold_changes")
    return new.sparkSession.read.schema(changes.schema).parquet(export_path)


def mask_pii(gold: DataFrame, secret: str) -> DataFrame:
    """Remove PII from gold rows, replacing customers and payees with deterministic tokens.

    Columns are allowlisted so that new gold columns can't leak. The secret appears in the query
    plan: keep it out of logs with ``spark.sql.redaction.string.regex``.
    """
    return gold.selectExpr(
        "countryOrig",
        "id",
        f"{pseudonymise(secret, 'customer_id')} AS customer_token",
        f"{pseudonymise(secret, 'accountDest')} AS payee_token",
        "age_group",
        "kind",
        "amount",
        f"{utc_day('event_date')} AS event_day",
        "countryDest",
        "is_fraud",
    )


def export_by_country(gold: DataFrame, destination: str, secret: str) -> DataFrame:
    """Export masked rows partitioned by origin country and return all exported rows."""
    masked = mask_pii(gold, secret)
    # Partition by a copy of the country code so that the data files retain the original column.
    by_origin = masked.selectExpr("*", "countryOrig AS origin")
    export_path = export_snapshot(
        by_origin, destination, "masked_by_country", ["origin"]
    )
    return (
        gold.sparkSession.read.schema(masked.schema)
        .options(**RECURSIVE_READ_OPTIONS)
        .parquet(export_path)
    )


def _plan_customer_partitioning(payments: DataFrame) -> tuple[Column, int]:
    """Return a partition key and a partition count large enough to avoid spilling.

    The key is a hash of the customer id, salted with the payment id for hot customers.
    """
    customer_hashes = payments.selectExpr("hash(customer_id) AS payer")
    (hot_keys,) = customer_hashes.freqItems(["payer"], _HOT_KEY_FRACTION).first()
    partition_key = F.hash(
        "customer_id", when(F.hash("customer_id").isin(hot_keys), col("id"))
    )
    parallelism = payments.sparkSession.sparkContext.defaultParallelism
    return partition_key, max(parallelism, payments.count() // _PAYMENTS_PER_TASK)
