"""Normalize the flat order export into products, customers, sales and sale lines.

The export's `row_id` records file order. Each entity takes its attributes from its first valid row,
and surrogate keys are assigned in that order, so results do not depend on physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing, standins
from tillworks.functions.measures import TAX_RATE, apply_rate
from tillworks.functions.standins import DEFAULT_SEED
from tillworks.operators.relational import (
    compute_once,
    running_total,
    with_range_buckets,
)
from tillworks.schemas import CUSTOMERS, MONEY, ORDER_EXTRACT_SCHEMA
from tillworks.scratch import materialize

# The export has no payment type, so it is derived from the ship mode.
PAYMENT_BY_SHIP_MODE = {
    "Standard Class": "Efectivo",
    "Second Class": "Tarjeta",
    "First Class": "Tarjeta",
    "Same Day": "QR",
}
OTHER_PAYMENT = "Transferencia"

COST_RATE = Decimal("0.70")
HEADER_DISCOUNT_RATE = Decimal("0.01")

FILLABLE_CUSTOMER_COLUMNS = ("email", "phone", "age", "registration_date")

# Header columns, taken from the first line of each order.
HEADER_CELLS = ("order_date", "customer_code", "region_name", "ship_mode")
# Line numbering is distributed across tasks for orders with more lines than this.
LARGE_ORDER_LINES = 100_000

_CODE_COLUMNS = ("order_code", "customer_code", "product_code")
_CELL_PARSERS = {
    "order_date": parsing.to_month_first_date,
    "sales_amount": lambda column: parsing.to_decimal(column, "decimal(18,4)"),
    "quantity": lambda column: parsing.to_integer(column, "int"),
    "discount": lambda column: parsing.to_decimal(column, "decimal(5,4)"),
}


def validate(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Add a `typed` struct of parsed values and a `status` that is `valid` or the first failed check."""
    cleaned_fields = ", ".join(
        f"{_clean_cell(name)} AS {name}" for name in (*_CODE_COLUMNS, *_CELL_PARSERS)
    )
    parsed_fields = ", ".join(
        f"{parse(f'cell.{name}')} AS {name}" for name, parse in _CELL_PARSERS.items()
    )
    parsed = compute_once(
        compute_once(raw, f"struct({cleaned_fields})", "cell"),
        f"struct({parsed_fields})",
        "typed",
    )
    return parsed.selectExpr(
        *ORDER_EXTRACT_SCHEMA,
        *passthrough_cols,
        "typed",
        """CASE WHEN '' IN (cell.order_code, cell.customer_code, cell.product_code)
                     OR row_id IS NULL THEN 'missing_key'
                WHEN typed.order_date IS NULL THEN 'bad_date'
                WHEN typed.sales_amount IS NULL OR typed.quantity IS NULL
                     OR typed.discount IS NULL THEN 'bad_number'
                WHEN typed.discount = 1 THEN 'full_discount'
                ELSE 'valid' END AS status""",
    )


def valid_lines(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid lines, parsed and trimmed, with null strings replaced by empty strings."""
    data_cols = [name for name in ORDER_EXTRACT_SCHEMA if name != "row_id"]
    return validated.filter("status = 'valid'").selectExpr(
        "row_id",
        *passthrough_cols,
        *(
            f"{f'typed.{name}' if name in _CELL_PARSERS else _clean_cell(name)} AS {name}"
            for name in data_cols
        ),
    )


def rejected_lines(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the invalid lines with their raw values and rejection `reason`."""
    return validated.filter("status != 'valid'").selectExpr(
        *ORDER_EXTRACT_SCHEMA, *passthrough_cols, "status AS reason"
    )


def price_lines(lines: DataFrame) -> DataFrame:
    """Derive the unit price and the gross, discount and net amounts from the discounted sales amount.

    Each amount is rounded to cents before it is used in the next step, as on a printed receipt.
    """
    paid_units = F.expr("quantity * (1 - greatest(discount, 0BD))").cast(
        "decimal(16,4)"
    )
    unit_price = F.when(F.col("quantity") == 0, 0).otherwise(
        F.col("sales_amount") / paid_units
    )
    return (
        lines.withColumn("unit_price", unit_price.try_cast(MONEY))
        .withColumn("gross_amount", F.expr("unit_price * quantity").try_cast(MONEY))
        .withColumn("line_discount", F.expr("gross_amount * discount").try_cast(MONEY))
        .withColumn(
            "net_amount", F.expr("gross_amount - line_discount").try_cast(MONEY)
        )
    )


def number_lines(lines: DataFrame, long_order: int = LARGE_ORDER_LINES) -> DataFrame:
    """Add `line_n`, the 1-based line number within each order, sorted by `row_id`."""
    line_n = F.expr("row_number() OVER (PARTITION BY order_code ORDER BY row_id)")
    hot_keys = lines.groupBy("order_code").count().filter(F.col("count") > long_order)
    if hot_keys.isEmpty():
        return lines.withColumn("line_n", line_n)
    hot_keys = materialize(hot_keys, "long-orders")
    skewed = with_range_buckets(
        materialize(lines.join(hot_keys, "order_code", "left_semi"), "long-lines"),
        "row_id",
    )
    skewed = running_total(skewed, "row_id", "line_n", group=["order_code"]).withColumn(
        "line_n", F.expr("int(line_n)")
    )
    return (
        lines.join(hot_keys, "order_code", "left_anti")
        .withColumn("line_n", line_n)
        .unionByName(skewed)
    )


def extract_products(priced: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the product catalogue, taking attributes, price and creation date from each product's first line."""
    attribute_cols = (
        "product_name",
        "category",
        "subcategory",
        "unit_price",
        "order_date",
    )
    return _deduplicate_with_surrogate_keys(
        priced, "product_code", "product_id", attribute_cols
    ).select(
        "product_id",
        "product_code",
        F.col("product_name").alias("name"),
        "category",
        "subcategory",
        "unit_price",
        apply_rate(F.col("unit_price"), COST_RATE).alias("unit_cost"),
        F.expr("concat('SUP-', upper(left(category, 3))) AS supplier_code"),
        standins.stock("product_code", seed).alias("stock"),
        F.col("order_date").alias("created_at"),
        F.lit(1).alias("active"),
    )


def extract_customers(lines: DataFrame) -> DataFrame:
    """Extract customers with their earliest order date, splitting each name after its first word."""
    attribute_cols = ("city", "state", "country", "segment")
    first_order_date = F.min("order_date").alias("first_order_date")
    customers = _deduplicate_with_surrogate_keys(
        lines,
        "customer_code",
        "customer_id",
        ("customer_name", *attribute_cols),
        first_order_date,
    )
    name_parts = F.split("customer_name", f"[{parsing.WHITE_SPACE}]+")
    return customers.withColumn("words", name_parts).selectExpr(
        "customer_id",
        "customer_code",
        "if(customer_name = '', 'Unknown', words[0]) AS first_name",
        "array_join(slice(words, 2, size(words)), ' ') AS last_name",
        *attribute_cols,
        "first_order_date",
    )


def extract_sales(
    priced: DataFrame,
    *,
    discount_rate: Decimal | None = HEADER_DISCOUNT_RATE,
    tax_rate: Decimal = TAX_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build sale headers with their totals, retaining the source `customer_code`.

    The export has no header discount. With `discount_rate=None`, each sale gets a synthetic rate.
    """
    orders = extract_orders(priced, *line_totals())
    return as_sales(orders, discount_rate=discount_rate, tax_rate=tax_rate, seed=seed)


def extract_orders(priced: DataFrame, *totals: Column) -> DataFrame:
    """Return one row per `order_code` with its `sale_id`, `HEADER_CELLS` and the given aggregates."""
    return _deduplicate_with_surrogate_keys(
        priced, "order_code", "sale_id", HEADER_CELLS, *totals
    )


def line_totals() -> list[Column]:
    return [
        F.count("*").alias("items_count"),
        F.sum("gross_amount").try_cast(MONEY).alias("gross_amount"),
        F.sum("net_amount").alias("net_amount"),
    ]


def as_sales(
    orders: DataFrame,
    *,
    discount_rate: Decimal | None = HEADER_DISCOUNT_RATE,
    tax_rate: Decimal = TAX_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert orders aggregated with `line_totals` into sale headers."""
    rate = (
        standins.header_discount_rate("order_code", seed)
        if discount_rate is None
        else discount_rate
    )
    taxable_amount = F.col("net_amount") - F.col("discount_header")
    return (
        orders.withColumn("discount_header", apply_rate(F.col("net_amount"), rate))
        .withColumn("tax", apply_rate(taxable_amount, tax_rate))
        .select(
            "sale_id",
            "order_code",
            F.col("order_date").alias("sale_date"),
            standins.opening_hours_time("order_code", "order_date", seed).alias(
                "sale_datetime"
            ),
            "customer_code",
            F.expr("concat('STORE-', upper(left(region_name, 2))) AS store_id"),
            _payment_type().alias("payment_type"),
            "items_count",
            "gross_amount",
            "discount_header",
            "tax",
            (taxable_amount + F.col("tax")).try_cast(MONEY).alias("total_amount"),
        )
    )


def remap_keys(
    facts: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace the natural key in the fact table with the dimension's surrogate key."""
    columns = [surrogate_key if name == natural_key else name for name in facts.columns]
    return facts.join(
        dimension.select(natural_key, surrogate_key), natural_key
    ).selectExpr(*columns)


def first_order_dates(sales: DataFrame) -> DataFrame:
    first_order_date = F.to_date(F.min("sale_datetime")).alias("first_order_date")
    return sales.groupBy("customer_id").agg(first_order_date)


def backfill_customers(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fill null or missing contact details, age and registration date, preserving existing values.

    The input must include `first_order_date`. Adds `filled_columns`, the number of values filled, and
    `filled_email_user`, which is set only when the email address is synthetic.
    """
    missing_cols = [
        name for name in FILLABLE_CUSTOMER_COLUMNS if name not in customers.columns
    ]
    name_sql = "concat(coalesce(first_name, ''), '.', coalesce(last_name, ''))"
    email_user_sql = (
        f"concat(replace(lower({name_sql}), ' '), right(string(customer_id), 2))"
    )
    null_count_sql = " + ".join(
        f"int({column} IS NULL)" for column in FILLABLE_CUSTOMER_COLUMNS
    )
    domain = standins.email_domain("customer_id", seed)
    fill_values = {
        "email": F.concat("filled_email_user", F.lit("@"), domain),
        "phone": standins.phone("customer_id", seed),
        "age": standins.age("customer_id", seed),
        "registration_date": standins.registration_date(
            "customer_id", "first_order_date", seed
        ),
    }
    return (
        customers.selectExpr(
            "*",
            *(
                f"cast(NULL AS {CUSTOMERS.columns[column]}) AS {column}"
                for column in missing_cols
            ),
        )
        .withColumn(
            "filled_email_user", F.expr(f"if(email IS NULL, {email_user_sql}, NULL)")
        )
        .withColumn("filled_columns", F.expr(null_count_sql))
        .withColumns(
            {
                column: F.coalesce(column, fill_value)
                for column, fill_value in fill_values.items()
            }
        )
    )


def _deduplicate_with_surrogate_keys(
    lines: DataFrame,
    natural_key: str,
    surrogate_key: str,
    columns: Sequence[str],
    *totals: Column,
) -> DataFrame:
    """Deduplicate by natural key and assign consecutive surrogate keys.

    `columns` come from each key's first line, while `totals` are aggregated over all of its lines.
    """
    first_row = F.min_by(F.struct("row_id", *columns), "row_id").alias("first")
    deduplicated = (
        lines.groupBy(natural_key)
        .agg(first_row, *totals)
        .select("*", "first.*")
        .drop("first")
    )
    return running_total(
        with_range_buckets(materialize(deduplicated, natural_key), "row_id"),
        "row_id",
        surrogate_key,
    )


def _payment_type() -> Column:
    cases = (
        f"WHEN '{mode}' THEN '{payment}'"
        for mode, payment in PAYMENT_BY_SHIP_MODE.items()
    )
    return F.expr(f"CASE ship_mode {' '.join(cases)} ELSE '{OTHER_PAYMENT}' END")


def _clean_cell(column: str) -> str:
    return f"coalesce({parsing.trim_whitespace(column)}, '')"
