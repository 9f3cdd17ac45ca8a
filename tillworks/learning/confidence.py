"""Estimate the purchase probability of a recommended product with logistic regression on past offers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.calendar import month_index
from tillworks.scratch import materialize

HISTORY_MONTHS = 6

# Grouping keys for monthly purchase rates before the offer's month: by customer, by product and by both.
_HISTORY_GROUP_KEYS = {
    "customer_rate": ["customer_id"],
    "product_rate": ["product_id"],
    "repeat_rate": ["customer_id", "product_id"],
}
FEATURES = {
    "position": "ln(entry_position)",
    "score": "tanh(score)",
    **{name: f"ln(0.1 + {name})" for name in _HISTORY_GROUP_KEYS},
}

_EPSILON = 1e-6


@dataclass(frozen=True)
class ConfidenceModel:
    """Logistic regression coefficients for `FEATURES`, with the training set's base conversion rate."""

    intercept: float
    weights: Mapping[str, float]
    base_rate: float

    def probability(self) -> Column:
        terms = (
            weight * F.expr(FEATURES[name]) for name, weight in self.weights.items()
        )
        sigmoid = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return F.least(F.greatest(sigmoid, F.lit(_EPSILON)), F.lit(1 - _EPSILON))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        params = {
            "intercept": self.intercept,
            "base_rate": self.base_rate,
            **self.weights,
        }
        columns = (F.lit(value).alias(name) for name, value in params.items())
        return spark.range(1, numPartitions=1).select(*columns)

    @classmethod
    def from_frame(cls, df: DataFrame) -> ConfidenceModel:
        params = df.first().asDict()
        return cls(
            intercept=params.pop("intercept"),
            base_rate=params.pop("base_rate"),
            weights=params,
        )


def with_history_features(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add purchase rates, using only complete months before each offer to avoid data leakage."""
    purchase_events = purchases.withColumns(
        {"month": month_index("sale_datetime"), "times": F.lit(1)}
    )
    offer_events = offers.withColumns(
        {"month": month_index("sale_timestamp"), "times": F.lit(0)}
    )
    offer_events = enriched = materialize(offer_events, "offers")
    (first_month,) = purchase_events.agg(F.min("month")).first()
    num_months = F.greatest(
        F.least(F.col("month") - F.lit(first_month), F.lit(HISTORY_MONTHS)), F.lit(1)
    )
    for name, keys in _HISTORY_GROUP_KEYS.items():
        monthly_keys = [*keys, "month"]
        lookback_window = (
            Window.partitionBy(*keys).orderBy("month").rangeBetween(-HISTORY_MONTHS, -1)
        )
        # Partial aggregation shrinks customer and product counts before the shuffle; pairs need a prefilter.
        history = (
            purchase_events.join(offer_events, keys, "left_semi")
            if len(keys) > 1
            else purchase_events
        )
        rates = (
            history.unionByName(offer_events, allowMissingColumns=True)
            .groupBy(*monthly_keys)
            .agg(F.sum("times").alias("times"))
            .select(
                *monthly_keys,
                (F.sum("times").over(lookback_window) / num_months).alias(name),
            )
        )
        enriched = enriched.join(rates, monthly_keys)
    return enriched.fillna(0.0, list(_HISTORY_GROUP_KEYS)).drop("month", "times")


def fit(training_data: DataFrame) -> ConfidenceModel:
    """Fit the model, falling back to a constant smoothed rate if either class is missing."""
    num_offers, num_conversions = training_data.selectExpr(
        "count(*)", "count_if(converted)"
    ).first()
    if num_conversions in (0, num_offers):
        smoothed_rate = (num_conversions + 1) / (num_offers + 2)
        return ConfidenceModel(
            math.log(smoothed_rate / (1 - smoothed_rate)), {}, smoothed_rate
        )
    examples = training_data.select(
        array_to_vector(F.array(*map(F.expr, FEATURES.values()))).alias("features"),
        F.col("converted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_offers, maxIter=50, tol=1e-5).fit(
        examples
    )
    weights = dict(zip(FEATURES, map(float, model.coefficients)))
    return ConfidenceModel(model.intercept, weights, num_conversions / num_offers)


def compute_log_losses(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Return one row with the mean log loss of `probability` and of a constant base-rate baseline."""

    def mean_log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(F.when(F.col("converted"), probability).otherwise(1 - probability))
        )

    return predictions.agg(
        F.count("*").alias("tested_offers"),
        mean_log_loss(F.col("probability")).alias("log_loss"),
        mean_log_loss(F.lit(base_rate)).alias("baseline_log_loss"),
    )
