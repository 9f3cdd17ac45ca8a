"""Aggregates maintained incrementally from the entity topics, without reprocessing history.

Each batch is first upserted into the aggregate's base table. The before and after images of the
affected rows then give the delta: a duplicate has no effect, and a correction retracts the values
it replaces.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.calendar import ntz_to_unix_micros
from tillworks.functions.measures import safe_divide
from tillworks.operators import baskets, messages, sketches
from tillworks.operators.upsert import (
    keep_first_by,
    latest_fields,
    build_versioned_schema,
    summed,
)
from tillworks.schemas import MONEY_TOTAL, SALE_LINES, SALES
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import Tables
from tillworks.sources.versions import SnapshotTable
from tillworks.streaming.job import Monitor

LATENESS_THRESHOLD = timedelta(hours=1)
BEST_SELLER_SHARE = 0.002


class DailySummary(Monitor):
    """Maintains the daily sales mart. Each batch writes only the affected days.

    Distinct customer counts stay exact by tracking orders per customer and day: a day gains a
    customer when that order count becomes nonzero and loses one when it drops to zero.
    """

    topics = (SALES.topic,)
    _FIELDS = ("sale_datetime", "customer_id", "items_count", "total_amount")

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._sales = KeyedTable(
            spark,
            f"{base_path}/sales",
            build_versioned_schema(SALES, self._FIELDS),
            SALES.keys,
            latest_fields,
        )
        visit_key_schema = {"customer_id": "bigint", "sale_date": "date"}
        self._visits = KeyedTable(
            spark,
            f"{base_path}/visits",
            {**visit_key_schema, "orders": "bigint"},
            list(visit_key_schema),
            summed,
            nullable_keys=True,
        )
        daily_schema = {
            "sale_date": "date",
            "total_sales": MONEY_TOTAL,
            "total_orders": "bigint",
            "priced_orders": "bigint",
            "total_customers": "bigint",
            "total_items": "bigint",
        }
        self._days = KeyedTable(
            spark,
            f"{base_path}/days",
            daily_schema,
            ["sale_date"],
            summed,
            nullable_keys=True,
        )

    def seed(self, tables: Tables) -> None:
        """Initialize the mart from the stored sales."""
        if self._days.exists():
            return
        sales = tables.sales.withColumn("sign", F.lit(1))
        sale_count = tables.sales.count()
        run_concurrently(
            self._spark,
            lambda: self._sales.seed(sales, sale_count),
            lambda: self._visits.seed(self._visit_changes(sales), sale_count),
        )
        visits = self._visits.read().withColumn("sign", F.lit(1))
        self._days.seed(self._day_changes(sales, visits), expected_rows=0)

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return messages.decode_entity_changes(raw_messages, SALES, self._FIELDS)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self._sales.upsert(batch_df, batch_id)
        signed_sales = materialize(self._sales.last_difference(), "sales")
        self._visits.upsert(self._visit_changes(signed_sales), batch_id)
        self._days.upsert(
            self._day_changes(signed_sales, self._visits.last_difference()), batch_id
        )

    def current(self) -> DataFrame:
        return self._days.read().select(
            "sale_date",
            "total_sales",
            "total_orders",
            safe_divide(F.col("total_sales"), F.col("priced_orders")).alias(
                "avg_order_value"
            ),
            "total_customers",
            "total_items",
        )

    @staticmethod
    def _visit_changes(signed_sales: DataFrame) -> DataFrame:
        visit_deltas = signed_sales.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            "to_date(sale_datetime) AS sale_date",
            "bigint(sign) AS orders",
        )
        return summed(visit_deltas, ["customer_id", "sale_date"])

    @staticmethod
    def _day_changes(signed_sales: DataFrame, signed_visits: DataFrame) -> DataFrame:
        order_deltas = signed_sales.selectExpr(
            "to_date(sale_datetime) AS sale_date",
            f"cast(sign * total_amount AS {MONEY_TOTAL}) AS total_sales",
            "bigint(sign) AS total_orders",
            "bigint(if(total_amount IS NULL, 0, sign)) AS priced_orders",
            "sign * items_count AS total_items",
        )
        customer_deltas = signed_visits.selectExpr(
            "sale_date", "bigint(sign) AS total_customers"
        )
        return summed(
            order_deltas.unionByName(customer_deltas, allowMissingColumns=True),
            ["sale_date"],
        )


class HourlyStoreRevenue(Monitor):
    """Aggregates revenue per store in hourly event-time windows, using only the first message for each sale.

    POS terminals send some sales weeks late. A watermark would drop those, so window state is kept in a table.
    """

    topics = (SALES.topic,)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        lateness_threshold: timedelta = LATENESS_THRESHOLD,
    ) -> None:
        self._late_micros = lateness_threshold // timedelta(microseconds=1)
        window_schema = {"window_start": "timestamp_ntz", "store_id": "string"}
        metrics_schema = {
            "orders": "bigint",
            "revenue": MONEY_TOTAL,
            "late_orders": "bigint",
        }
        message_schema = {
            "sale_id": "bigint",
            "msg_offset": "bigint",
            "msg_partition": "int",
        }
        keep_first = keep_first_by("msg_offset", "msg_partition")
        self._window = list(window_schema)
        self._figures = list(metrics_schema)
        self._sales = KeyedTable(
            spark,
            f"{base_path}/sales",
            message_schema | window_schema | metrics_schema,
            SALES.keys,
            keep_first,
        )
        self._windows = KeyedTable(
            spark,
            f"{base_path}/windows",
            window_schema | metrics_schema,
            self._window,
            summed,
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        sales = messages.decode_entity_changes(
            raw_messages, SALES, ["sale_datetime", "store_id", "total_amount"]
        )
        delay_micros = F.unix_micros("msg_time") - ntz_to_unix_micros("sale_datetime")
        day_start = F.to_date("sale_datetime").cast("timestamp_ntz")
        return sales.dropna(subset=["sale_datetime", "store_id"]).withColumns(
            {
                "window_start": F.timestamp_add(
                    "HOUR", F.hour("sale_datetime"), day_start
                ),
                "orders": F.lit(1),
                "revenue": F.col("total_amount"),
                "late_orders": (delay_micros > self._late_micros).cast("int"),
            }
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self._sales.upsert(batch_df, batch_id)
        deltas = self._sales.last_difference().selectExpr(
            *self._window, *(f"sign * {name} AS {name}" for name in self._figures)
        )
        self._windows.upsert(summed(deltas, self._window), batch_id)

    def current(self) -> DataFrame:
        return self._windows.read()


class BasketCounts(Monitor):
    """Maintains basket counts per product and product pair as sale lines arrive or are corrected."""

    topics = (SALE_LINES.topic,)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        line_schema = build_versioned_schema(SALE_LINES, ["product_id"])
        self._lines = KeyedTable(
            spark, f"{base_path}/lines", line_schema, SALE_LINES.keys, latest_fields
        )
        pair_key_schema = {"product_a": "bigint", "product_b": "bigint"}
        self._counts = KeyedTable(
            spark,
            f"{base_path}/counts",
            {**pair_key_schema, "baskets": "bigint"},
            list(pair_key_schema),
            summed,
        )

    def seed(self, tables: Tables) -> None:
        """Initialize the basket counts from the stored sale lines."""
        if self._lines.exists() and self._counts.exists():
            return
        line_count = tables.lines.count()
        run_concurrently(
            self._spark,
            lambda: self._lines.seed(tables.lines, line_count),
            lambda: self._counts.seed(baskets.basket_counts(tables.lines), line_count),
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        lines = messages.decode_entity_changes(raw_messages, SALE_LINES, ["product_id"])
        return lines.filter("product_id_set_by IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self._lines.upsert(batch_df, batch_id)
        self._counts.upsert(
            baskets.basket_count_changes(self._lines.last_difference()), batch_id
        )

    def current(self) -> DataFrame:
        return self._counts.read()


class BestSellers(Monitor):
    """Finds products in at least `min_share` of delivered line messages, using a fixed-size heavy-hitters sketch.

    Estimates never overcount, and undercount by at most `min_share / 4` of the total.
    Deduplication would require unbounded state, so redelivered messages are counted again.
    """

    topics = (SALE_LINES.topic,)

    def __init__(
        self, spark: SparkSession, base_path: str, min_share: float = BEST_SELLER_SHARE
    ) -> None:
        self._share = min_share
        self._capacity = math.ceil(4 / min_share)
        self._counters = SnapshotTable(
            spark, f"{base_path}/counters", sketches.COUNTERS
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return messages.decode_entity_changes(
            raw_messages, SALE_LINES, ["product_id"]
        ).select("product_id")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        updated_counters = sketches.update_counters(
            self._counters.read_before(batch_id), batch_df, self._capacity
        )
        self._counters.replace(updated_counters, batch_id)

    def current(self) -> DataFrame:
        return sketches.find_heavy_hitters(
            self._counters.read(), self._share, self._capacity
        )
