"""Sketches and aggregates whose size is independent of payment volume."""

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.functions.times import utc_day
from tierflow.storage.scratch import cut_lineage

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def customer_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of paying customers per origin country and day.

    Duplicates have no effect, and sketches of late-arriving data can be appended to stored ones.
    """
    grouped = payments.groupBy(
        *exprs("countryOrig", f"{utc_day('event_date')} AS event_day")
    )
    sketches = grouped.agg(
        *exprs(f"hll_sketch_agg(customer_id, {SKETCH_PRECISION}) AS sketch")
    )
    return sketches.filter("event_day IS NOT NULL")


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct customers per country from sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
    grouped = exploded.groupBy(
        *exprs("countryOrig", "date_add(event_day, days_later) AS event_day")
    )
    daily_sketch = "hll_union_agg(sketch) FILTER (WHERE days_later = 0)"
    estimates = grouped.agg(
        *exprs(
            f"hll_sketch_estimate({daily_sketch}) AS customers_1d",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS customers_7d",
            "min(days_later) = 0 AS active",
        )
    )
    return estimates.filter("active").drop("active")


def estimate_amount_quantiles(payments: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate amount percentiles per kind and origin, with rank error at most 1 / ``accuracy``."""
    quantiles = f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy}) AS q"
    aggregated = payments.groupBy("kind", "countryOrig").agg(
        *exprs("count(*) AS payment_count", quantiles)
    )
    return aggregated.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def find_heavy_hitter_payees(payments: DataFrame, one_in: int = 500) -> DataFrame:
    """Find accounts that receive at least 1 / ``one_in`` of all payments.

    Counts are exact. Partial aggregation per account is so cheap compared with the deduplication
    shuffle that a sketch would offer no benefit.
    """
    counts = cut_lineage(
        payments.groupBy("accountDest").agg(*exprs("count(*) AS estimated_count"))
    )
    (total,) = counts.selectExpr("coalesce(sum(estimated_count), 0)").first()
    heavy_hitters = counts.filter(f"estimated_count * {one_in} >= {total}")
    return heavy_hitters.selectExpr("*", f"{total}L AS total_rows")
