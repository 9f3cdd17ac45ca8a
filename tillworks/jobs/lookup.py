"""Look up sales by id, including the header, customer and line items with product names."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.schemas import CUSTOMERS, ENTITIES, PRODUCTS, SALE_LINES, SALES
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.tables import Tables

_HEADER_COLUMNS = (
    "sale_datetime",
    "customer_id",
    "store_id",
    "payment_type",
    "total_amount",
)
_LINE_ARRAY_COLUMNS = {
    "line_numbers": "line_n",
    "product_ids": "product_id",
    "product_names": "name",
    "net_amounts": "net_amount",
}


class SaleLookup:
    """Looks up sales against the current state of the tables on each call.

    For large keyed tables, only the pages around the requested ids are read (`sources.key_folders`). Headers
    and lines are fetched first, and their foreign keys determine which customers and products to fetch.
    """

    def __init__(self, tables: Tables) -> None:
        self._spark = tables.spark
        self._tables = {entity: tables.live(entity) for entity in ENTITIES}

    def records(self, sale_ids: int | Iterable[int] | DataFrame) -> DataFrame:
        """Return one row per distinct non-null id, found or not, with its request count in `requests`.

        `sale_ids` is a single id, an iterable, or a DataFrame with `sale_id`. Missing values are null. The four
        array columns have one element per line, in line order, and are empty for a sale without lines.
        """
        if not isinstance(sale_ids, DataFrame):
            id_array = pa.array(
                [sale_ids] if isinstance(sale_ids, int) else list(sale_ids), pa.int64()
            )
            sale_ids = self._spark.createDataFrame(pa.table({"sale_id": id_array}))
        grouped_ids = sale_ids.filter("sale_id IS NOT NULL").groupBy(
            F.col("sale_id").cast("long").alias("sale_id")
        )
        lookup_keys = materialize(
            grouped_ids.agg(F.count("*").alias("requests")), "requests"
        )
        headers, lines = run_concurrently(
            self._spark,
            lambda: self._headers(lookup_keys),
            lambda: self._lines(lookup_keys),
        )
        return (
            lookup_keys.join(headers, "sale_id", "left")
            .join(lines, "sale_id", "left")
            .selectExpr(
                "sale_id",
                "requests",
                "coalesce(has_header, false) AS has_header",
                *_HEADER_COLUMNS,
                "email",
                *(
                    f"coalesce(lines.{field}, array()) AS {name}"
                    for name, field in _LINE_ARRAY_COLUMNS.items()
                ),
            )
        )

    def _headers(self, lookup_keys: DataFrame) -> DataFrame:
        headers = materialize(
            self._tables[SALES].lookup(lookup_keys).select("sale_id", *_HEADER_COLUMNS),
            "headers",
        )
        customers = self._tables[CUSTOMERS].lookup(
            headers.select("customer_id").distinct()
        )
        enriched = headers.join(
            customers.select("customer_id", "email"), "customer_id", "left"
        )
        return enriched.withColumn("has_header", F.lit(True))

    def _lines(self, lookup_keys: DataFrame) -> DataFrame:
        matched = (
            self._tables[SALE_LINES]
            .lookup(lookup_keys)
            .select("sale_id", "line_n", "product_id", "net_amount")
        )
        lines = materialize(matched, "lines")
        products = self._tables[PRODUCTS].lookup(lines.select("product_id").distinct())
        enriched = lines.join(
            products.select("product_id", "name").hint("rebalance"),
            "product_id",
            "left",
        )
        return enriched.groupBy("sale_id").agg(
            F.sort_array(F.collect_list(F.struct(*_LINE_ARRAY_COLUMNS.values()))).alias(
                "lines"
            )
        )
