"""Cluster customers by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tierflow.functions.sql import exprs
from tierflow.storage.scratch import cut_lineage

BEHAVIOUR_FEATURES = {
    "activity": "ln(1 + count(*))",
    "spend": "ln(1 + avg(abs(amount)))",
    "abroad": "avg(int(countryOrig != countryDest))",
}


def segment_customers(
    payments: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying customer's behaviour features and k-means ``segment``.

    Clustering uses standardised features.
    """
    features = payments.groupBy("customer_id").agg(
        *exprs(*(f"{sql} AS {name}" for name, sql in BEHAVIOUR_FEATURES.items()))
    )
    features = cut_lineage(features)
    moments = features.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in BEHAVIOUR_FEATURES)
    )
    scaled_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(BEHAVIOUR_FEATURES, moments.first())
        if stddev
    ]
    if not scaled_exprs:
        return features.selectExpr("*", "0 AS segment")
    assembled = features.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")
