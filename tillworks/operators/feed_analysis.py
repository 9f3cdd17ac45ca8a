"""Summary metrics, score histogram and top products for documents, built from two incremental aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators import insights
from tillworks.operators.relational import top_k
from tillworks.operators.upsert import summed, merge_by_sum
from tillworks.schemas import Columns
from tillworks.scratch import materialize

TOP_PRODUCTS = 20

# The row with a null score holds the document count.
SCORE_COUNTS_SCHEMA = {"score": "double", "entries": "bigint", "documents": "bigint"}


def count_entries_by_score(documents: DataFrame) -> DataFrame:
    scores = insights.entries(documents).selectExpr(
        "score", "1L AS entries", "0L AS documents"
    )
    return summed(scores.union(documents.selectExpr("NULL", "0L", "1L")), ["score"])


def count_entries_by_product(documents: DataFrame) -> DataFrame:
    """Count `entries` per product, keeping the labels of its first entry in its latest document by `recency`."""
    labels = "struct(entry.product_name, entry.name, entry.category) AS entry"
    entries = insights.entries(documents, "recency", labels=True).selectExpr(
        "product_id",
        "1L AS entries",
        f"struct(recency, -entry_position AS ahead, {labels}) AS newest",
    )
    return merge_by_sum("entries")(
        entries.filter("product_id IS NOT NULL"), ["product_id"]
    )


def product_counts_schema(recency_type: str) -> Columns:
    labels_type = "struct<product_name: string, name: string, category: string>"
    latest_entry_type = (
        f"struct<recency: {recency_type}, ahead: int, entry: {labels_type}>"
    )
    return {"product_id": "bigint", "entries": "bigint", "newest": latest_entry_type}


def views(
    score_counts: DataFrame,
    product_counts: DataFrame,
    look_up_products: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the union of the `figures`, `histogram` and `top` views, with null for columns a view lacks."""
    summary = score_counts.selectExpr(
        "coalesce(sum(entries), 0) AS entry_count",
        "coalesce(sum(documents), 0) AS document_count",
        "try_divide(sum(score * entries), sum(entries)) AS avg_score",
        "min(score) AS low_score",
        "max(score) AS high_score",
    ).select(
        F.lit("figures").alias("view_name"),
        F.lit(1).alias("row_position"),
        "entry_count",
        "document_count",
        product_counts.selectExpr("count(*)").scalar().alias("distinct_products"),
        "avg_score",
        "low_score",
        "high_score",
    )
    histogram = insights.histogram(score_counts.filter("score IS NOT NULL")).selectExpr(
        "'histogram' AS view_name",
        "bin_number AS row_position",
        "entry_count",
        "bin_low AS low_score",
        "bin_high AS high_score",
    )
    top_products = top_k(
        product_counts,
        TOP_PRODUCTS,
        [F.desc("entries"), F.asc("product_id")],
        "row_position",
    )
    top_products = materialize(top_products.select("*", "newest.entry"), "leaders")
    top_view = insights.labelled(
        top_products, look_up_products(top_products)
    ).selectExpr(
        "'top' AS view_name",
        "row_position",
        "entries AS entry_count",
        "product_id",
        "product_name",
        "category",
    )
    return summary.unionByName(histogram, allowMissingColumns=True).unionByName(
        top_view, allowMissingColumns=True
    )
