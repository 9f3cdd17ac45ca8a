"""Queries on the stored recommendation documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import conversion, feed, insights
from tillworks.sources.tables import Tables


def flatten_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the documents to one row per entry, with product name and category."""
    tables = Tables(spark, folder)
    return insights.flatten(tables.documents, tables.products)


def rerank_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each document's entries by score and fill in their percentages."""
    return insights.rerank(Tables(spark, folder).documents)


def per_sale_recommendation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry count, score percentages and confidence for each document."""
    return insights.per_sale_stats(Tables(spark, folder).documents)


def recommendation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall document, entry and distinct product counts, with score statistics."""
    return insights.overall_stats(Tables(spark, folder).documents)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of entry scores with 20 equal-width bins."""
    return insights.score_histogram(Tables(spark, folder).documents)


def most_recommended_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequently recommended products."""
    tables = Tables(spark, folder)
    return insights.most_recommended(tables.documents, tables.products)


def unserved_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales whose document has no recommendations, with the reason."""
    return insights.unserved_sales(Tables(spark, folder).documents)


def recommended_sale_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, store, payment type and totals of every sale that has a document."""
    tables = Tables(spark, folder)
    return insights.sale_context(tables.documents, tables.sales, tables.customers)


def recommended_basket_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchased items of every sale that has a document."""
    tables = Tables(spark, folder)
    return insights.basket_detail(tables.documents, tables.lines, tables.products)


def latest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent documents."""
    latest = feed.latest_documents(Tables(spark, folder).documents)
    return latest.select(
        "list_position", "sale_id", "customer_id", "created_at", "entry_count"
    )


def latest_recommendation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the 50 most recent documents, as shown alongside the feed."""
    return insights.overall_stats(
        feed.latest_documents(Tables(spark, folder).documents)
    )


def recommendation_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day conversion rate of recommendations by model and list position."""
    tables = Tables(spark, folder)
    offers = conversion.offers(tables.documents, tables.sales)
    purchases = conversion.purchases(tables.sales, tables.lines)
    return conversion.conversion_rates(conversion.with_converted(offers, purchases))
