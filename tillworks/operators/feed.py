"""Build and update the feed of the latest recommendation documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import array_size_or_zero
from tillworks.operators.relational import top_k
from tillworks.schemas import DOCUMENT_SCHEMA

FEED_LENGTH = 50

# Stored documents have no message metadata or `received_at`.
FEED_SCHEMA = {
    "feed_position": "int",
    "origin": "string",
    **DOCUMENT_SCHEMA,
    "entry_count": "int",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "received_at": "timestamp",
    "total_received": "bigint",
}


def latest_documents(documents: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Return the `n` latest documents. A null `created_at` sorts last and is filled with the sale timestamp."""
    order = [F.desc_nulls_last("created_at"), F.asc("sale_id")]
    # Count a single nested field so the scan can prune the others.
    with_counts = documents.withColumn(
        "entry_count", F.expr(array_size_or_zero("recommendations.product_id"))
    )
    latest = top_k(with_counts, n, order, "list_position")
    return latest.withColumn("created_at", F.coalesce("created_at", "sale_timestamp"))


def build_initial_feed(documents: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Seed the feed with the latest stored documents and a `total_received` of 0."""
    return latest_documents(documents, n).selectExpr(
        "list_position AS feed_position",
        "'stored' AS origin",
        *DOCUMENT_SCHEMA,
        "entry_count",
        "0L AS total_received",
    )


def merge_feed(received: DataFrame, feed: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Merge received documents into the feed, with the latest message first and stored documents last."""
    previous_total = feed.selectExpr("coalesce(max(total_received), 0)").scalar()
    total = previous_total + received.selectExpr("count(*)").scalar()
    incoming = received.selectExpr(
        "*",
        "'topic' AS origin",
        f"{array_size_or_zero('recommendations')} AS entry_count",
    )
    existing = feed.withColumnRenamed("feed_position", "was_at").drop("total_received")
    order = [
        *map(F.desc_nulls_last, ("msg_time", "msg_partition", "msg_offset")),
        F.asc("was_at"),
    ]
    merged = top_k(
        existing.unionByName(incoming, allowMissingColumns=True),
        n,
        order,
        "feed_position",
    )
    return merged.drop("was_at").withColumn("total_received", total)
