"""Streaming job that generates recommendations for incoming sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import documents, messages
from tillworks.operators.baskets import bought, collect_basket_products
from tillworks.operators.scoring import Scorer
from tillworks.operators.upsert import keep_first_by, keep_last_by
from tillworks.schemas import RECOMMENDATIONS_TOPIC, SALES
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.model_store import ModelStore
from tillworks.sources.tables import LiveTable
from tillworks.sources.topics import TopicSink, TopicSource
from tillworks.sources.warehouse import DocumentTable
from tillworks.streaming.deadlines import QueryWithTimers, DelayQueue
from tillworks.streaming.job import StreamJob

# Long enough for ingestion to write one small batch of sale lines.
RETRY_DELAY = timedelta(seconds=3)


class SaleRecommender(StreamJob):
    """Scores each sale from its stored lines, then upserts and publishes its recommendation document.

    The model is loaded once at startup. A sale whose lines aren't stored yet is retried once, then
    rejected if they are still missing. In a long-running stream, each such sale has its own
    `retry_delay` timer. A catch-up run retries after processing the backlog.
    """

    topics = (SALES.topic,)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: ModelStore,
        sink: TopicSink,
        *,
        sales: LiveTable,
        lines: LiveTable,
        products: LiveTable,
        retry_delay: timedelta = RETRY_DELAY,
    ) -> None:
        self._spark = spark
        self._patience = retry_delay
        self._keeps_running = False
        self._scorer = Scorer.of(model.load().neighbors)
        self._sink = sink
        self._sales = sales
        self._lines = lines
        self._products = products
        self.documents = DocumentTable(spark, base_path)
        self.rejects = KeyedTable(
            spark,
            f"{base_path}/unscored_sales",
            {**messages.SALE_EVENT_SCHEMA, "reason": "string"},
            ["sale_id", "msg_partition", "msg_offset"],
            keep_first_by("msg_time"),
        )
        self.waiting = DelayQueue(
            spark, f"{base_path}/waiting_sales", messages.SALE_EVENT_SCHEMA
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        new_events = messages.sale_events(raw_messages).withColumn(
            "waited", F.lit(False)
        )
        return new_events.unionByName(
            self.waiting.due().withColumn("waited", F.lit(True))
        )

    def start(
        self, source: TopicSource, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery | QueryWithTimers:
        self._keeps_running = interval is not None
        query = super().start(source, checkpoint, interval)
        return (
            QueryWithTimers(query, self.waiting.start_timers())
            if self._keeps_running
            else query
        )

    def run(
        self, source: TopicSource, checkpoint: str, interval: str | None = None
    ) -> None:
        super().run(source, checkpoint, interval)
        if interval is None:
            self.waiting.release_all()
            super().run(source, checkpoint)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        latest_events = keep_last_by("msg_offset", "msg_partition", "waited")(
            batch_df, ["sale_id"]
        )
        sales = materialize(latest_events, "sales")
        lines = bought(self._lines.lookup(sales)).select(
            "sale_id", "line_n", "product_id"
        )
        lines = materialize(lines, "lines")
        sales_without_lines = sales.join(lines, "sale_id", "left_anti")
        retry_delay = self._patience if self._keeps_running else None
        # A retried batch may find lines that the first attempt didn't, so it isn't skipped by batch ID.
        run_concurrently(
            self._spark,
            lambda: self._serve(sales, lines),
            lambda: self._reject(sales_without_lines.filter("waited")),
            lambda: self.waiting.admit(
                sales_without_lines.filter("NOT waited"), retry_delay
            ),
        )

    def _reject(self, expired_sales: DataFrame) -> None:
        if not expired_sales.isEmpty():
            self.rejects.upsert(expired_sales.withColumn("reason", F.lit("no_lines")))

    def _serve(self, sales: DataFrame, lines: DataFrame) -> None:
        if lines.isEmpty():
            return
        sale_headers = self._sales.lookup(sales.filter("customer_id IS NULL"))
        baskets = messages.resolve_customers(sales, sale_headers).join(
            collect_basket_products(lines), "sale_id"
        )
        new_docs = documents.recommend_batch(
            baskets, lines, self._products.lookup, self._scorer
        )
        stored_docs = self.documents.upsert(new_docs)
        self._sink.publish(RECOMMENDATIONS_TOPIC, documents.encode(stored_docs))
