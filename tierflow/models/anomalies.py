"""Unsupervised anomaly scoring of payments within each payment kind."""

from pyspark.sql import DataFrame

from tierflow.operators.joins import with_group_totals

MIN_PAYMENTS = 30
MIN_DETERMINANT = 1e-9

# The 99.9th percentile of the score under a bivariate normal distribution.
ANOMALY_THRESHOLD = 13.8


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Score each payment by its squared Mahalanobis distance from the mean for its kind.

    The features are the log-scaled amount and origin balance.
    """
    features = payments.selectExpr(
        "id",
        "kind",
        "amount",
        "ln(1 + abs(amount)) AS x",
        "ln(1 + abs(oldBalanceOrig)) AS y",
    )
    moments = [
        "count(*) AS n",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "var_pop(x) AS xx",
        "var_pop(y) AS yy",
        "covar_pop(x, y) AS xy",
    ]
    centred = with_group_totals(features, "kind", moments).selectExpr(
        "*", "x - mean_x AS dx", "y - mean_y AS dy", "xx * yy - xy * xy AS determinant"
    )
    score_expr = f"""CASE WHEN n >= {MIN_PAYMENTS} AND determinant >= {MIN_DETERMINANT}D
        THEN (yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / determinant END"""
    scored = centred.selectExpr("id", "kind", "amount", f"{score_expr} AS score")
    return scored.selectExpr("*", f"(score > {ANOMALY_THRESHOLD}D) IS TRUE AS unusual")
