"""Incrementally load newly landed order files into the normalised entities, preserving existing IDs.

Each load records its input files, upserts into each table under its own batch ID, and writes a completion
marker last. After a failure, the next run retries the load, and tables that already committed the batch skip it.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import JobError
from tillworks.filesystem import Folder
from tillworks.operators import csv_records, normalize
from tillworks.operators.normalize import (
    HEADER_CELLS,
    backfill_customers,
    extract_customers,
    extract_orders,
    extract_products,
    remap_keys,
)
from tillworks.operators.relational import RANGE, join_to_aggregate, running_total
from tillworks.operators.upsert import keep_last_by
from tillworks.schemas import (
    CUSTOMERS,
    ENTITIES,
    EXTRACT_HEADERS,
    ORDER_EXTRACT_SCHEMA,
    PRODUCTS,
    SALE_LINES,
    SALES,
    Columns,
    to_string_schema,
)
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_records
from tillworks.sources.keyed_table import REVISION, KeyedTable

log = logging.getLogger(__name__)

Extractor = Callable[[DataFrame], DataFrame]

# A landed file is either named `<anything><id>.csv` or stored in a `file_id=<id>` partition directory.
_FILE_ID_PATTERN = r"file_id=(-?\d+)(?:/[^/]+)?$|(\d+)\.csv$"


class OrderStore:
    """Keyed tables for the four entities, including their natural keys, and for rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, columns: Columns, keys: Sequence[str]) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{folder}/{name}",
                {**columns, REVISION: "bigint"},
                keys,
                keep_last_by(REVISION),
            )

        self._spark = spark
        self._finished = Folder(spark, f"{folder}/finished_loads")
        self._files = open_table(
            "loaded_files",
            {"file_id": "bigint", "name": "string", "load": "int"},
            ["file_id"],
        )
        header_schema = {
            "sale_id": "bigint",
            **to_string_schema(["order_code", *HEADER_CELLS]),
            "order_date": "date",
        }
        self._orders = open_table("orders", header_schema, SALES.keys)
        self.products = open_table(
            PRODUCTS.name, {**PRODUCTS.columns, "product_code": "string"}, PRODUCTS.keys
        )
        self.customers = open_table(
            CUSTOMERS.name,
            {**CUSTOMERS.columns, "customer_code": "string"},
            CUSTOMERS.keys,
        )
        self.sales = open_table(
            SALES.name, {**SALES.columns, "order_code": "string"}, SALES.keys
        )
        self.lines = open_table(
            SALE_LINES.name,
            {**SALE_LINES.columns, "file_id": "bigint"},
            SALE_LINES.keys,
        )
        rejects_schema = {
            "load": "int",
            **ORDER_EXTRACT_SCHEMA,
            "file_id": "bigint",
            "reason": "string",
        }
        self.rejects = open_table("rejected_lines", rejects_schema, ["load", "row_id"])

    def start_from(self, raw_df: DataFrame) -> dict[str, int]:
        """Run the initial load, assigning the same IDs as `normalize_orders`. No-op once it has completed."""
        return (
            {}
            if self._finished.names()
            else self._load(raw_df.withColumn("file_id", F.lit(None).cast("long")), 0)
        )

    def append(self, landing_dir: str) -> dict[str, int]:
        """Load new files from the landing directory in file ID order, and return the added row count per entity."""
        load_id = len(self._finished.names())
        landed_df = self._spark.createDataFrame(
            _list_landed_files(self._spark, landing_dir), "file_id bigint, name string"
        )
        added_counts = {entity.name: 0 for entity in ENTITIES}
        while names := self._files_of(load_id, landed_df):
            counts = self._load(
                _read_in_file_order(
                    self._spark, [f"{landing_dir}/{name}" for name in names]
                ),
                load_id,
            )
            added_counts = {
                entity: count + counts[entity] for entity, count in added_counts.items()
            }
            load_id += 1
        log.info("Added %s", added_counts)
        return added_counts

    def _files_of(self, load_id: int, landed_df: DataFrame) -> list[str]:
        """Return the file names registered for a load, first registering any new files if it has none."""
        files_df = self._files.read().filter(F.col("load") == load_id)
        if files_df.isEmpty():
            files_df = landed_df.join(
                self._files.read(), "file_id", "left_anti"
            ).withColumn("load", F.lit(load_id))
            files_df = files_df if files_df.isEmpty() else self._files.upsert(files_df)
        return [name for (name,) in files_df.select("name").collect()]

    def _load(self, raw_df: DataFrame, load_id: int) -> dict[str, int]:
        batch_id = f"load{load_id}"
        validated_df = materialize(normalize.validate(raw_df, "file_id"), "validated")
        priced_df = materialize(
            normalize.price_lines(normalize.valid_lines(validated_df, "file_id")),
            "priced",
        )
        rejected_df = normalize.rejected_lines(validated_df, "file_id").withColumn(
            "load", F.lit(load_id)
        )

        def insert_new(
            table: KeyedTable,
            code_col: str,
            id_col: str,
            extract: Extractor,
            enrich: Extractor | None = None,
        ) -> int:
            new_df = _build_new_records(
                priced_df, table.read(), code_col, id_col, extract
            )
            return table.upsert(enrich(new_df) if enrich else new_df, batch_id).count()

        *added_counts, _ = run_concurrently(
            self._spark,
            lambda: insert_new(
                self.products, "product_code", "product_id", extract_products
            ),
            lambda: insert_new(
                self.customers,
                "customer_code",
                "customer_id",
                extract_customers,
                backfill_customers,
            ),
            lambda: insert_new(self._orders, "order_code", "sale_id", extract_orders),
            lambda: self.rejects.upsert(rejected_df, batch_id),
        )
        lines_df = self._add_lines(priced_df, batch_id)
        self._total_sales(lines_df, batch_id)
        self._finished.create(batch_id)
        return {
            entity.name: count
            for entity, count in zip(ENTITIES, [*added_counts, lines_df.count()])
        }

    def _add_lines(self, priced_df: DataFrame, batch_id: str) -> DataFrame:
        lines_df = remap_keys(
            normalize.number_lines(priced_df),
            self._orders.read(),
            "order_code",
            "sale_id",
        )
        lines_df = materialize(
            remap_keys(lines_df, self.products.read(), "product_code", "product_id"),
            "lines",
        )
        max_line_df = (
            self.lines.lookup(lines_df)
            .groupBy("sale_id")
            .agg(F.max("line_n").alias("earlier"))
        )
        joined_df = join_to_aggregate(lines_df, max_line_df, "sale_id", "left")
        return self.lines.upsert(
            joined_df.withColumn("line_n", F.expr("line_n + coalesce(earlier, 0)")),
            batch_id,
        )

    def _total_sales(self, new_lines_df: DataFrame, batch_id: str) -> None:
        totals_df = (
            self.lines.lookup(new_lines_df)
            .groupBy("sale_id")
            .agg(*normalize.line_totals())
        )
        sales_df = normalize.as_sales(
            self._orders.lookup(new_lines_df).join(totals_df, "sale_id")
        )
        self.sales.upsert(
            remap_keys(sales_df, self.customers.read(), "customer_code", "customer_id"),
            batch_id,
        )


def _build_new_records(
    priced_df: DataFrame,
    existing_df: DataFrame,
    code_col: str,
    id_col: str,
    extract: Extractor,
) -> DataFrame:
    """Build records for new natural keys, assigning surrogate keys after the current maximum of `id_col`."""
    max_id = existing_df.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return extract(priced_df.join(existing_df, code_col, "left_anti")).withColumn(
        id_col, F.col(id_col) + max_id
    )


def _list_landed_files(spark: SparkSession, landing_dir: str) -> list[tuple[int, str]]:
    """List the landed files as (file ID, name) pairs, deduplicated by file ID."""
    names_by_id = {}
    for name in Folder(spark, landing_dir).names():
        if match := re.search(_FILE_ID_PATTERN, name):
            names_by_id[int(match[1] or match[2])] = name
        elif not name.startswith(("_", ".")):
            raise JobError(f"{landing_dir}/{name} has no file id in its name.")
    return list(names_by_id.items())


def _read_in_file_order(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw order lines, assigning a sequential `row_id` by file ID and position within the file."""
    file_id = F.concat(
        *(F.regexp_extract("file", _FILE_ID_PATTERN, group) for group in (1, 2))
    ).cast("long")
    records_df = read_records(spark, paths).withColumn("file_id", file_id)
    numbered_df = running_total(
        records_df.withColumn(RANGE, F.struct("file_id", "file", "place.split")),
        "place",
        "row_id",
    )
    headers = {
        name: header for name, header in EXTRACT_HEADERS.items() if name != "row_id"
    }
    return csv_records.map_cells_by_header(numbered_df, headers, "file_id", "row_id")
