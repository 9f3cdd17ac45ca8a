"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.measures import sum_money
from tillworks.scratch import materialize

NUM_CLUSTERS = 5

# Log transforms stop outliers, such as a shared walk-in account, from dominating the clusters.
FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "log1p(orders)",
    "spend": "log1p(greatest(total_spent, 0))",
}


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Return each customer's recency in days (as of the latest sale overall), order count and spend."""
    profiles = materialize(
        sales.dropna(subset=["customer_id", "sale_datetime"])
        .groupBy("customer_id")
        .agg(
            F.to_date(F.max("sale_datetime")).alias("last_day"),
            F.count("*").alias("orders"),
            sum_money("total_amount").alias("total_spent"),
        ),
        "profiles",
    )
    (latest_sale_date,) = profiles.agg(F.max("last_day")).first()
    recency = F.datediff(F.lit(latest_sale_date), "last_day").alias("recency_days")
    return profiles.select("customer_id", recency, "orders", "total_spent")


def compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    """Return each feature's mean and standard deviation (0 if constant) across customers."""
    features = profiles.selectExpr(
        *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )
    return (
        features.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("avg(value) AS mean"),
            F.expr("if(min(value) = max(value), 0, stddev_pop(value)) AS deviation"),
        )
    )


def assign_clusters(
    profiles: DataFrame, scaling_stats: DataFrame, k: int = NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Add the standardized features and the `cluster_id` assigned by k-means."""
    scaled_cols = {name: F.lit(0.0) for name in FEATURES}
    for name, mean, stddev in scaling_stats.filter("deviation > 0").take(len(FEATURES)):
        scaled_cols[name] = (F.expr(FEATURES[name]) - mean) / stddev
    features = profiles.withColumns(scaled_cols).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    if profiles.isEmpty():
        return features.withColumn("cluster_id", F.lit(0)).drop("features")
    model = KMeans(
        k=k, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).drop("features")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the customer count and the mean of each standardized feature per cluster."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("customers"), *means)
