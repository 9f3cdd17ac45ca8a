"""Streaming jobs that consume published recommendation documents. Each deduplicates redelivered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import documents, feed_analysis, insights
from tillworks.operators.feed import (
    FEED_SCHEMA,
    FEED_LENGTH,
    merge_feed,
    build_initial_feed,
)
from tillworks.operators.relational import union_all
from tillworks.operators.upsert import summed, merge_by_sum
from tillworks.schemas import RECOMMENDATIONS_TOPIC
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import LiveTable, Tables
from tillworks.sources.versions import SnapshotTable
from tillworks.streaming.job import Monitor, StreamJob
from tillworks.streaming.redelivery import SeenMessages

# Sort key that orders documents from oldest to newest. Stored documents have no message metadata and sort first.
_RECENCY_TYPE = "struct<sent: timestamp, part: int, at: bigint, made: timestamp_ntz, flipped_id: bigint>"


class RecommendationFeed(StreamJob):
    """Maintains the latest documents with their receipt timestamps, and a count of all documents received.

    Each feed row is a complete document, so any function in `operators.insights` can be applied to the feed.
    """

    topics = (RECOMMENDATIONS_TOPIC,)

    def __init__(
        self, spark: SparkSession, base_path: str, length: int = FEED_LENGTH
    ) -> None:
        self._length = length
        self._seen = SeenMessages(spark, f"{base_path}/seen")
        self.feed = SnapshotTable(spark, f"{base_path}/feed", FEED_SCHEMA)

    def seed(self, tables: Tables) -> None:
        """Initialize the feed with the latest stored documents, which published documents later evict."""
        if not self.feed.exists():
            self.feed.replace(build_initial_feed(tables.documents, self._length))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self._receive(batch_df, batch_id)

    def _receive(self, raw_messages: DataFrame, batch_id: str) -> DataFrame:
        decoded_docs = documents.decode(
            self._seen.first_deliveries(raw_messages, batch_id)
        ).drop("topic")
        new_docs = materialize(
            decoded_docs.withColumn("received_at", F.current_timestamp()), "documents"
        )
        self.feed.replace(
            merge_feed(new_docs, self.feed.read_before(batch_id), self._length),
            batch_id,
        )
        return new_docs


class FeedAnalysis(RecommendationFeed):
    """Extends the feed with summary metrics, a score histogram and top products, for the feed and for all documents.

    Feed results are written to `views` after each batch. For all documents, a batch only increments
    the per-score and per-product counts, from which `current` derives the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        products: LiveTable,
        length: int = FEED_LENGTH,
    ) -> None:
        super().__init__(spark, base_path, length)
        self._spark, self._products = spark, products
        self.views = SnapshotTable(spark, f"{base_path}/feed_views")
        score_schema = feed_analysis.SCORE_COUNTS_SCHEMA
        product_schema = feed_analysis.product_counts_schema(_RECENCY_TYPE)
        self._scores = KeyedTable(
            spark,
            f"{base_path}/scores",
            score_schema,
            ["score"],
            summed,
            nullable_keys=True,
        )
        self._offers = KeyedTable(
            spark,
            f"{base_path}/offers",
            product_schema,
            ["product_id"],
            merge_by_sum("entries"),
        )

    def seed(self, tables: Tables) -> None:
        """Initialize the feed, counts and views from the stored documents."""
        super().seed(tables)
        recency_expr = f"cast((NULL, NULL, NULL, created_at, ~sale_id) AS {_RECENCY_TYPE}) AS recency"
        stored_docs = tables.documents.selectExpr("*", recency_expr)
        run_concurrently(
            self._spark,
            lambda: self._scores.seed(
                feed_analysis.count_entries_by_score(stored_docs)
            ),
            lambda: self._offers.seed(
                feed_analysis.count_entries_by_product(stored_docs)
            ),
            lambda: self.views.exists() or self._store_views(None),
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        recency_expr = f"cast((msg_time, msg_partition, msg_offset, NULL, NULL) AS {_RECENCY_TYPE}) AS recency"
        new_docs = self._receive(batch_df, batch_id).selectExpr("*", recency_expr)
        run_concurrently(
            self._spark,
            lambda: self._scores.upsert(
                feed_analysis.count_entries_by_score(new_docs), batch_id
            ),
            lambda: self._offers.upsert(
                feed_analysis.count_entries_by_product(new_docs), batch_id
            ),
            lambda: self._store_views(batch_id),
        )

    def current(self) -> DataFrame:
        """Return the views for both scopes, `feed` and `all`."""
        overall_views = feed_analysis.views(
            self._scores.read(), self._offers.read(), self._products.lookup
        )
        views_by_scope = {"feed": self.views.read(), "all": overall_views}
        return union_all(
            views.selectExpr(f"'{scope}' AS scope", "*")
            for scope, views in views_by_scope.items()
        )

    def _store_views(self, batch_id: str | None) -> None:
        feed = self.feed.read().coalesce(1).selectExpr("*", "-feed_position AS recency")
        entry_counts = feed_analysis.count_entries_by_score(
            feed
        ), feed_analysis.count_entries_by_product(feed)
        self.views.replace(
            feed_analysis.views(*entry_counts, self._products.lookup), batch_id
        )


class RecommendationCounts(Monitor):
    """Tracks each product's recommendation count, average and maximum score, and last publish time."""

    topics = (RECOMMENDATIONS_TOPIC,)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        schema = {
            "product_id": "bigint",
            "times_recommended": "bigint",
            "score_sum": "double",
            "max_score": "double",
            "last_published": "timestamp",
        }
        self._merge = merge_by_sum("times_recommended", "score_sum")
        self._seen = SeenMessages(spark, f"{base_path}/seen")
        self._counts = KeyedTable(
            spark, f"{base_path}/counts", schema, ["product_id"], self._merge
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        new_docs = documents.decode(self._seen.first_deliveries(batch_df, batch_id))
        entries = insights.entries(new_docs, "msg_time").filter(
            "product_id IS NOT NULL"
        )
        counts = entries.selectExpr(
            "product_id",
            "1L AS times_recommended",
            "score AS score_sum",
            "score AS max_score",
            "msg_time AS last_published",
        )
        self._counts.upsert(self._merge(counts, ["product_id"]), batch_id)

    def current(self) -> DataFrame:
        avg_score_expr = "score_sum / times_recommended AS avg_score"
        return self._counts.read().selectExpr(
            "product_id",
            "times_recommended",
            avg_score_expr,
            "max_score",
            "last_published",
        )
