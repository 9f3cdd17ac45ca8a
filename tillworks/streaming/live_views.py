"""Streaming job that maintains the live sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import messages, quality, reports, statistics
from tillworks.operators.filters import SaleFilter, with_sale_calendar
from tillworks.operators.reports import LATEST_SALES, LISTED_SALES
from tillworks.operators.upsert import latest_fields, build_versioned_schema
from tillworks.schemas import SALES
from tillworks.scratch import materialize
from tillworks.session import map_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import Tables
from tillworks.sources.versions import SnapshotTable
from tillworks.streaming.job import StreamJob
from tillworks.streaming.profile import RunningMetrics

VIEWS = ("figures", "statistics", "completeness", "listing")

# The views must not depend on delivery order, so streamed sales sort after stored ones by their
# earliest broker timestamp, rather than by the order in which an entity table ingested them.
_STATE_SCHEMA = {
    **SALES.columns,
    "ingest_seq": "struct<is_streamed: boolean, number: bigint>",
}


class LiveSalesViews(StreamJob):
    """Refreshes the `VIEWS` over the most recently inserted sales after every batch.

    The filter is applied after limiting to the `latest` sales. With `latest=None`, the views cover all
    matching sales and are updated incrementally from each batch's changes (`RunningMetrics`). The state
    then depends on the filter, so each filter needs its own `base_path`.
    """

    topics = (SALES.topic,)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        sale_filter: SaleFilter | None = None,
        latest: int | None = LATEST_SALES,
    ) -> None:
        self._spark = spark
        self._selection = sale_filter or SaleFilter()
        self._size = latest or LISTED_SALES
        self._running = (
            RunningMetrics(spark, f"{base_path}/running") if latest is None else None
        )
        columns = build_versioned_schema(SALES, SALES.attributes) | _STATE_SCHEMA
        self._sales = KeyedTable(
            spark, f"{base_path}/sales", columns, SALES.keys, latest_fields
        )
        self._kept = SnapshotTable(spark, f"{base_path}/kept_sales", _STATE_SCHEMA)
        self.views = {
            name: SnapshotTable(spark, f"{base_path}/{name}") for name in VIEWS
        }

    def seed(self, tables: Tables) -> None:
        """Initialize from the stored sales and build the views, so they are available before the first message."""
        self._sales.seed(
            tables.sales.withColumn("ingest_seq", F.expr("(false, ingest_seq)"))
        )
        if not all(view.exists() for view in self.views.values()):
            if self._running:
                self._running.seed(self._selection.apply(self._sales.read()))
            self._keep_latest(self._sales.read(), None)
            self._refresh(None)

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        changes = messages.decode_entity_changes(raw_messages, SALES)
        return changes.withColumn("ingest_seq", F.expr("(true, unix_micros(msg_time))"))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        changes = self._sales.upsert(batch_df, batch_id)
        if self._running:
            self._running.add(
                materialize(
                    self._selection.apply(self._sales.last_difference()), "sales"
                ),
                batch_id,
            )
        if not self._advance(changes, batch_id):
            self._keep_latest(self._sales.read(), batch_id)
        self._refresh(batch_id)

    def _advance(self, changes: DataFrame, batch_id: str) -> bool:
        """Update the latest sales from the previous snapshot and `changes`. Return False if a full scan is needed.

        A late message can reveal that a sale is older than recorded, so that it drops out and a buffered
        sale takes its place. A full table scan is only needed when a batch exhausts the buffer.
        """
        previous = self._kept.read_before(batch_id)
        # Break ties on `ingest_seq` by treating the higher sale ID as older.
        sort_key = F.struct("ingest_seq", F.bitwise_not("sale_id"))
        unchanged = previous.join(changes, "sale_id", "left_anti")
        candidates = unchanged.unionByName(
            self._sales.lookup(changes).select(*_STATE_SCHEMA)
        )
        if previous.coalesce(1).count() < self._size:
            # A snapshot this small already contained every eligible sale.
            self._keep_latest(candidates, batch_id)
            return True
        self._keep_latest(
            candidates.filter(sort_key >= previous.select(F.min(sort_key)).scalar()),
            batch_id,
        )
        return self._kept.read().coalesce(1).count() >= self._size

    def _keep_latest(self, sales: DataFrame, batch_id: str | None) -> None:
        """Store the latest sales needed by the views, plus a buffer of the same size."""
        eligible = self._selection.apply(sales) if self._running else sales
        self._kept.replace(
            reports.get_latest_sales(eligible.select(*_STATE_SCHEMA), 2 * self._size),
            batch_id,
        )

    def _refresh(self, batch_id: str | None) -> None:
        # There are only a few thousand rows, so coalesce to one partition to avoid shuffles in the views.
        sales = self._selection.apply(
            reports.get_latest_sales(self._kept.read().coalesce(1), self._size)
        )
        builders = {
            "figures": lambda: reports.build_sales_views(sales),
            "statistics": lambda: statistics.compute_column_statistics(
                with_sale_calendar(sales), statistics.SALE_MEASURES, bounded=True
            ),
            "completeness": lambda: quality.completeness(sales.drop("ingest_seq")),
            "listing": lambda: reports.build_sales_listing(sales),
        }
        if metrics := self._running:
            builders |= {
                "figures": metrics.views,
                "statistics": metrics.statistics,
                "completeness": metrics.completeness,
            }
        map_concurrently(
            self._spark,
            lambda name: self.views[name].replace(builders[name](), batch_id),
            VIEWS,
        )
