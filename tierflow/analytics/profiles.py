"""Customer risk profiles built from payment behaviour and fraud history."""

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.operators.joins import join_skewed
from tierflow.operators.ordered import exact_median
from tierflow.storage.scratch import materialise


def build_risk_profiles(
    customers: DataFrame, payments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate cleaned payments per customer. ``labels`` must have one row per reviewed id."""
    required_columns = ["id", "customer_id", "countryDest", "amount", "event_date"]
    payments = materialise(payments.select(required_columns))
    per_destination = (
        join_skewed(payments, labels.filter("fraud"), "id", "left")
        .groupBy("customer_id", "countryDest")
        .agg(
            *exprs(
                "count(*) AS payments",
                "count(fraud) AS frauds",
                "sum(amount) AS amount",
                "max(event_date) AS latest",
            )
        )
    )
    totals = per_destination.groupBy("customer_id").agg(
        *exprs(
            "sum(payments) AS payment_count",
            "sum(frauds) AS fraud_count",
            "sum(amount) AS amount_sum",
            "count(*) AS destinations",
            "min(struct(-payments, countryDest)).countryDest AS top_destination",
            "max(latest) AS last_event",
        )
    )
    summaries = totals.join(
        exact_median(payments, ["customer_id"], "amount"), "customer_id"
    )
    profiles = customers.selectExpr("id AS customer_id").join(
        summaries, "customer_id", "left"
    )
    return profiles.selectExpr(
        "customer_id",
        "coalesce(payment_count, 0) AS payment_count",
        "coalesce(fraud_count, 0) AS fraud_count",
        "coalesce(amount_sum, 0) AS amount_sum",
        "median AS median_amount",
        "coalesce(destinations, 0) AS destinations",
        "top_destination",
        "last_event",
    )
