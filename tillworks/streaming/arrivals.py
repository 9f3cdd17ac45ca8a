"""Streaming jobs that consume both the sales and sale lines topics.

A line can arrive arbitrarily late relative to its sale, so a watermark cannot finalize a sale.
Instead, the jobs keep state in keyed tables and re-evaluate a sale whenever a batch references it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import arrivals, documents, messages
from tillworks.operators.arrivals import LINE_HISTORY, RETRY_DELAY
from tillworks.operators.baskets import collect_basket_products
from tillworks.operators.relational import without_broadcast
from tillworks.operators.scoring import Scorer
from tillworks.operators.upsert import (
    distinct_rows,
    keep_first_by,
    keep_last_by,
    latest_fields,
    summed,
)
from tillworks.schemas import RECOMMENDATIONS_TOPIC, SALE_LINES, SALES
from tillworks.scratch import materialize
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.keyed_table import REVISION, KeyedTable
from tillworks.sources.model_store import ModelStore
from tillworks.sources.tables import LiveTable, Tables
from tillworks.sources.topics import TopicSink
from tillworks.sources.warehouse import DocumentTable, EntityTable
from tillworks.streaming.job import Monitor, StreamJob

_SALE_MESSAGE_SCHEMA = {
    "sale_id": "bigint",
    "msg_partition": "int",
    "msg_offset": "bigint",
}
_MATCH_OUTCOME_SCHEMA = {
    "outcome": "string",
    "lines_seen": "bigint",
    REVISION: "bigint",
}


class _SaleAndLineJob(StreamJob):
    """Base class for jobs that maintain the line history and a job-specific table of sale message data."""

    topics = (SALES.topic, SALE_LINES.topic)

    def __init__(self, spark: SparkSession, base_path: str, sales: KeyedTable) -> None:
        self._spark = spark
        self._sales = sales
        self._history = KeyedTable(
            spark, f"{base_path}/line_history", LINE_HISTORY, ["sale_id"], distinct_rows
        )

    def seed(self, tables: Tables) -> None:
        """Seed the history with the stored lines, treating them as having arrived before any message."""
        self._history.seed(arrivals.stored_history(tables.lines))

    def _record(
        self, sales: DataFrame, raw_messages: DataFrame, batch_id: str
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch and return all sale rows and the full line history for the affected sales."""
        lines = messages.decode_entity_changes(raw_messages, SALE_LINES, ["product_id"])
        new_sales, new_lines = run_concurrently(
            self._spark,
            lambda: self._sales.upsert(sales, batch_id),
            lambda: self._history.upsert(arrivals.streamed_history(lines), batch_id),
        )
        sale_ids = materialize(
            new_sales.select("sale_id").union(new_lines.select("sale_id")).distinct(),
            "named",
        )
        # Both lookups are read several times, so materialize them to avoid repeating their scans and broadcasts.
        affected_sales, history = map_concurrently(
            self._spark,
            lambda table: materialize(table.lookup(sale_ids), "known"),
            [self._sales, self._history],
        )
        return affected_sales, history


class LateLineMatcher(_SaleAndLineJob, Monitor):
    """Classifies each sale message by whether its lines were already present, arrived in time, or timed out."""

    def __init__(
        self, spark: SparkSession, base_path: str, delay: timedelta = RETRY_DELAY
    ) -> None:
        super().__init__(spark, base_path, _open_event_log(spark, base_path))
        self._delay = delay
        keys = list(_SALE_MESSAGE_SCHEMA)
        self._verdicts = KeyedTable(
            spark,
            f"{base_path}/verdicts",
            _SALE_MESSAGE_SCHEMA | _MATCH_OUTCOME_SCHEMA,
            keys,
            keep_last_by(REVISION),
        )
        self._rejects = KeyedTable(
            spark,
            f"{base_path}/expired_sales",
            {**_SALE_MESSAGE_SCHEMA, "sign": "int"},
            keys,
            summed,
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        events, history = self._record(
            messages.sale_events(batch_df), batch_df, batch_id
        )
        self._verdicts.upsert(arrivals.verdicts(events, history, self._delay), batch_id)
        self._rejects.upsert(
            self._verdicts.last_difference().filter("outcome = 'expired'"), batch_id
        )

    def current(self) -> DataFrame:
        columns = ("msg_partition", "msg_offset", "sale_id", "outcome", "lines_seen")
        return self._verdicts.read().select(*columns)

    def rejects(self) -> DataFrame:
        """Return the expired messages. An entry is retracted if a line turns out to have been sent in time."""
        return self._rejects.read().drop("sign")


class IngestingRecommender(_SaleAndLineJob):
    """Ingests lines and scores sales in one stream, using each sale's lines as of the time it was sent.

    Later lines and corrections are upserted into the line table but do not update the documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: ModelStore,
        products: LiveTable,
        delay: timedelta = RETRY_DELAY,
    ) -> None:
        super().__init__(spark, base_path, _open_event_log(spark, base_path))
        self._scorer = Scorer.of(model.load().neighbors)
        self._products = products
        self._delay = delay
        self.lines = EntityTable(spark, base_path, SALE_LINES)
        self.documents = DocumentTable(spark, base_path)
        self._decisions = KeyedTable(
            spark,
            f"{base_path}/decisions",
            {"sale_id": "bigint", **_MATCH_OUTCOME_SCHEMA},
            ["sale_id"],
            keep_last_by(REVISION),
        )

    def seed(self, tables: Tables) -> None:
        seed_history = super().seed
        run_concurrently(
            self._spark,
            lambda: seed_history(tables),
            lambda: self.lines.seed(tables.lines),
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            self._spark,
            lambda: self.lines.upsert(
                messages.decode_entity_changes(batch_df, SALE_LINES), batch_id
            ),
            lambda: self._score(
                *self._record(messages.sale_events(batch_df), batch_df, batch_id),
                batch_id,
            ),
        )

    def served(self) -> DataFrame:
        """Return each document with the `outcome` and `lines_seen` of its source message."""
        return self.documents.read().join(
            self._decisions.read().drop(REVISION), "sale_id"
        )

    def _score(self, events: DataFrame, history: DataFrame, batch_id: str) -> None:
        match_outcomes = arrivals.verdicts(events, history, self._delay)
        decisions = materialize(arrivals.get_latest_verdicts(match_outcomes), "decided")
        lines = materialize(
            arrivals.get_lines_as_of_decision(decisions, history), "lines"
        )
        baskets = decisions.join(
            without_broadcast(collect_basket_products(lines)), "sale_id", "left"
        ).selectExpr(
            *decisions.columns, "coalesce(basket_products, array()) AS basket_products"
        )
        scored_docs = documents.recommend_batch(
            baskets, lines, self._products.lookup, self._scorer
        )
        run_concurrently(
            self._spark,
            lambda: self.documents.upsert(scored_docs, batch_id),
            lambda: self._decisions.upsert(decisions, batch_id),
        )


class RepairingRecommender(IngestingRecommender):
    """Also maintains a `repaired` document per sale, updated however late its lines arrive.

    A sale is re-evaluated in every batch that contains its header or any of its lines. New or changed
    baskets are scored and published, and sales with an empty basket remain in `rejects`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: ModelStore,
        products: LiveTable,
        sink: TopicSink,
    ) -> None:
        super().__init__(spark, f"{base_path}/as_sent", model, products)
        self._sink = sink
        self.repaired = DocumentTable(spark, base_path)
        columns = {
            **_SALE_MESSAGE_SCHEMA,
            "basket_products": "array<bigint>",
            REVISION: "bigint",
        }
        self._settled = KeyedTable(
            spark,
            f"{base_path}/settled_sales",
            columns,
            ["sale_id"],
            keep_last_by(REVISION),
        )

    def rejects(self) -> DataFrame:
        return (
            self._settled.read()
            .filter("size(basket_products) = 0")
            .select(*_SALE_MESSAGE_SCHEMA)
        )

    def report(self) -> DataFrame:
        """Return the repair outcome for each sale: `rejected`, `recovered`, `revised` or `kept`."""
        product_ids_col = "recommendations.product_id"
        repaired = without_broadcast(self.repaired.read())
        unrepaired = without_broadcast(self.documents.read())
        return (
            self._settled.read()
            .join(
                repaired.selectExpr("sale_id", f"{product_ids_col} AS repaired"),
                "sale_id",
                "left",
            )
            .join(
                unrepaired.selectExpr(
                    "sale_id", f"{product_ids_col} AS unrepaired_products"
                ),
                "sale_id",
                "left",
            )
            .selectExpr(
                "sale_id",
                """CASE WHEN size(basket_products) = 0 THEN 'rejected'
                        WHEN unrepaired_products IS NULL THEN 'recovered'
                        WHEN repaired != unrepaired_products THEN 'revised'
                        ELSE 'kept' END AS outcome""",
                "basket_products",
                "coalesce(repaired, array()) AS recommended_products",
                "unrepaired_products",
                "coalesce(array_size(array_intersect(unrepaired_products, basket_products)), 0) AS already_bought",
            )
        )

    def _score(self, events: DataFrame, history: DataFrame, batch_id: str) -> None:
        map_concurrently(
            self._spark,
            lambda step: step(events, history, batch_id),
            [super()._score, self._repair],
        )

    def _repair(self, events: DataFrame, history: DataFrame, batch_id: str) -> None:
        lines = materialize(
            latest_fields(history.drop("arrived_at"), SALE_LINES.keys), "lines"
        )
        latest_events = keep_last_by("msg_offset", "msg_partition")(events, ["sale_id"])
        sales = latest_events.join(
            without_broadcast(collect_basket_products(lines)), "sale_id", "left"
        )
        sales = materialize(
            sales.withColumn(
                "basket_products", F.coalesce("basket_products", F.array())
            ),
            "sales",
        )
        state_expr = "struct(msg_partition, msg_offset, basket_products)"
        previous = without_broadcast(self._settled.lookup(sales)).selectExpr(
            "sale_id", f"{state_expr} AS before"
        )
        changed = materialize(
            sales.join(previous, "sale_id", "left").filter(
                f"NOT before <=> {state_expr}"
            ),
            "changed",
        )
        # Include baskets that just became empty, so that their recommendations are retracted.
        to_score = changed.filter(
            "size(basket_products) > 0 OR size(before.basket_products) > 0"
        ).drop("before")
        if not to_score.isEmpty():
            basket_lines = lines.join(
                without_broadcast(to_score), "sale_id", "left_semi"
            )
            scored_docs = documents.recommend_batch(
                to_score, basket_lines, self._products.lookup, self._scorer
            )
            self._sink.publish(
                RECOMMENDATIONS_TOPIC,
                documents.encode(self.repaired.upsert(scored_docs, batch_id)),
            )
        # Update the state last, so that a batch that fails before publishing detects the same changes on retry.
        self._settled.upsert(changed, batch_id)


class BasketTracker(_SaleAndLineJob, Monitor):
    """Tracks when each sale has received the number of lines declared in its first header."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        headers = KeyedTable(
            spark,
            f"{base_path}/headers",
            {**_SALE_MESSAGE_SCHEMA, "msg_time": "timestamp", "items_count": "bigint"},
            ["sale_id"],
            keep_first_by("msg_time", "msg_partition", "msg_offset"),
        )
        super().__init__(spark, base_path, headers)
        columns = {
            "sale_id": "bigint",
            "expected_lines": "bigint",
            "received_lines": "bigint",
            "header_time": "timestamp",
            "completed_at": "timestamp",
            REVISION: "bigint",
        }
        self._progress = KeyedTable(
            spark, f"{base_path}/progress", columns, ["sale_id"], keep_last_by(REVISION)
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        new_headers = messages.decode_entity_changes(
            batch_df, SALES, ["items_count"]
        ).filter("items_count >= 1")
        headers, history = self._record(new_headers, batch_df, batch_id)
        self._progress.upsert(arrivals.basket_progress(headers, history), batch_id)

    def current(self) -> DataFrame:
        return self._progress.read().drop(REVISION)


def _open_event_log(spark: SparkSession, base_path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{base_path}/sale_events",
        messages.SALE_EVENT_SCHEMA,
        ["sale_id"],
        distinct_rows,
    )
