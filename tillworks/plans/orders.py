"""Queries on the flat order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.jobs import normalize as normalize_job
from tillworks.jobs.append import OrderStore
from tillworks.jobs.end_to_end import EndToEndRun
from tillworks.operators import csv_records, normalize
from tillworks.operators.csv_records import UTF_8
from tillworks.schemas import SALE_LINES, SALES
from tillworks.scratch import materialize, new_scratch_path
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import land_files, read_order_lines, write_order_lines
from tillworks.sources.tables import Tables

_LINE_AND_HEADER = (
    "int(quantity) AS quantity",
    "unit_price",
    "net_amount",
    "customer_id",
    "to_date(sale_datetime) AS sale_date",
    "store_id",
    "payment_type",
    "items_count",
    "total_amount",
)


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed order files into raw fields, with each file's charset."""
    return csv_records.parse_order_line_cells(Tables(spark, folder).extract_files)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines that can't be cast or priced, and return every line's status and typed values."""
    raw = Tables(spark, folder).order_extract
    valid, rejected = normalize_job.quarantine(
        raw, new_scratch_path(spark, "quarantine")
    )
    invalid = normalize.validate(rejected).select("row_id", "status", "typed.*")
    return (
        valid.selectExpr("*", "'valid' AS status")
        .select(*invalid.columns)
        .union(invalid)
    )


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid lines, numbered within each order, with unit price and gross, discount and net amounts."""
    columns = (
        "product_code",
        "quantity",
        "unit_price",
        "gross_amount",
        "line_discount",
        "net_amount",
    )
    priced = materialize(
        _load_priced_lines(spark, folder).select("row_id", "order_code", *columns),
        "lines",
    )
    return normalize.number_lines(priced).select(
        "row_id", "order_code", "line_n", *columns
    )


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the product catalogue from the order lines."""
    return normalize.extract_products(_load_priced_lines(spark, folder))


def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the customers from the order lines."""
    return normalize.extract_customers(_load_priced_lines(spark, folder))


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the sale headers from the order lines."""
    priced = _load_priced_lines(spark, folder)
    sales, customers = run_concurrently(
        spark,
        lambda: normalize.extract_sales(priced),
        lambda: normalize.extract_customers(priced),
    )
    return normalize.remap_keys(sales, customers, "customer_code", "customer_id")


def backfill_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored customers with missing contact details, age and registration date backfilled."""
    tables = Tables(spark, folder)
    customers = tables.customers.join(
        normalize.first_order_dates(tables.sales), "customer_id", "left"
    )
    return normalize.backfill_customers(customers).select(
        "customer_id",
        *normalize.FILLABLE_CUSTOMER_COLUMNS,
        "first_order_date",
        "filled_email_user",
        "filled_columns",
    )


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four entity folders and return the written lines joined to their sale headers."""
    raw = read_order_lines(spark, _export_order_csv(spark, folder), UTF_8)
    files = normalize_job.normalize_orders(
        raw, new_scratch_path(spark, "entities")
    ).files
    lines = files[SALE_LINES].rows.join(files[SALES].rows, "sale_id")
    return lines.selectExpr("sale_id", "line_n", "product_id", *_LINE_AND_HEADER)


def append_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export, append the landed files in two batches, and return all lines with their headers."""
    tables = Tables(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    store = OrderStore(spark, new_scratch_path(spark, "ledger"))
    store.start_from(tables.order_extract)
    in_first_batch = (
        F.col("file_id")
        <= tables.extract_files.select(F.percentile_approx("file_id", 0.5)).first()[0]
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        land_files(tables.extract_files.filter(batch_filter), landing_path)
        store.append(landing_path)
    product_codes = store.products.read().select("product_id", "product_code")
    lines = (
        store.lines.read()
        .join(product_codes, "product_id")
        .join(store.sales.read(), "sale_id")
    )
    id_columns = (
        "sale_id",
        "line_n",
        "file_id",
        "order_code",
        "product_id",
        "product_code",
    )
    return lines.selectExpr(*id_columns, *_LINE_AND_HEADER)


def extract_to_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from empty tables and return each order's recommendations."""
    pipeline = EndToEndRun(
        spark,
        _export_order_csv(spark, folder),
        new_scratch_path(spark, "run"),
        charset=UTF_8,
    )
    pipeline.run()
    return pipeline.recommendations()


def _load_priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    validated = normalize.validate(Tables(spark, folder).order_extract)
    return normalize.price_lines(normalize.valid_lines(validated))


def _export_order_csv(spark: SparkSession, folder: str) -> str:
    """Write the stored export as CSV input for the jobs, with values unchanged, and return the path."""
    path = new_scratch_path(spark, "extract")
    write_order_lines(Tables(spark, folder).order_extract, path)
    return path
