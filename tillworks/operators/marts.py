"""The five sales marts and the entity table joins they are built from.

Every mart treats null as a separate group, but never counts it as a distinct customer or store. Distinct
counts are exact; they shuffle on the counted value, alone or with the grouping key, so a skewed store
or product is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.measures import finite_or_null, mean, sum_money, total
from tillworks.operators.relational import estimate_num_tasks, top_k

TOP_CUSTOMERS = 100
TOP_PRODUCTS = 50


def sale_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their sale header, dropping lines without a header and headers without lines."""
    headers = sales.selectExpr(
        "sale_id", "sale_datetime", "customer_id", "store_id", "payment_type"
    )
    return lines.join(headers, "sale_id")


def sale_line_facts(
    sales: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich `sale_lines` with the month and product category, dropping unknown products."""
    categories = products.select("product_id", "category", "subcategory")
    return (
        sale_lines(sales, lines)
        .join(categories, "product_id")
        .selectExpr(
            "sale_id",
            "line_n",
            "trunc(to_date(sale_datetime), 'month') AS month_start",
            "sale_datetime",
            "customer_id",
            "store_id",
            "payment_type",
            "product_id",
            "category",
            "subcategory",
            "quantity",
            "unit_price",
            "net_amount",
        )
    )


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by calendar day. `total_items` counts lines, not units."""
    return sales.groupBy(F.to_date("sale_datetime").alias("sale_date")).agg(
        *_order_measures("total_sales"),
        F.count_distinct("customer_id").alias("total_customers"),
        total("items_count").alias("total_items"),
    )


def store_analysis(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id").agg(
        *_order_measures("total_sales"),
        total("items_count").alias("total_items"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def customer_analysis(sales: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top `k` customers by total spend."""
    customers = sales.groupBy("customer_id").agg(
        *_order_measures("total_spent"),
        F.min("sale_datetime").alias("first_purchase"),
        F.max("sale_datetime").alias("last_purchase"),
        F.count_distinct("store_id").alias("stores_visited"),
    )
    return get_top_customers(customers, k)


def get_top_customers(customers: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    sort_order = [F.desc("total_spent"), F.asc_nulls_last("customer_id")]
    return top_k(customers, k, sort_order, "spend_rank")


def top_products(
    sales: DataFrame, lines: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `k` products by revenue before discounts and tax, including uncatalogued products."""
    return get_top_products(
        line_totals(
            sale_lines(sales, lines), "product_id", tasks=estimate_num_tasks(lines)
        ),
        k,
    )


def line_totals(lines: DataFrame, *keys: Column | str, tasks: int = 1) -> DataFrame:
    """Aggregate quantity, revenue before discounts and tax, and distinct orders by `keys`.

    The distinct count holds each group's sale ids in memory. With multiple `tasks`, lines are partitioned
    by `sale_id`, so each task holds only its own sales and the partial counts can be summed.
    """
    measures = _total_quantity(), _total_revenue(), _distinct_orders()
    if tasks == 1:
        return lines.groupBy(*keys).agg(*measures)
    key_names = lines.select(*keys).columns
    partitioned = lines.withColumn(
        "share", F.pmod(F.hash("sale_id"), F.lit(tasks))
    ).repartitionById(tasks, "share")
    partial_totals = partitioned.groupBy("share", *keys).agg(*measures).drop("share")
    sums = (
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name not in key_names
    )
    return partial_totals.repartition(tasks, *key_names).groupBy(*key_names).agg(*sums)


def get_top_products(products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    # Round so that floating-point summation order doesn't break ties between equal revenues.
    sort_order = [F.round("total_revenue", 4).desc(), F.asc_nulls_last("product_id")]
    return top_k(products, k, sort_order, "revenue_rank")


def category_analysis(
    sales: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate by category and subcategory. A sale counts once in each group where it has a line."""
    totals = line_totals(
        sale_line_facts(sales, lines, products),
        "category",
        "subcategory",
        tasks=estimate_num_tasks(lines),
    )
    return totals.select(
        "category", "subcategory", "total_revenue", "total_quantity", "total_orders"
    )


def segment_category_sales(
    sales: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue, orders and buyers by customer segment and product category.

    Lines are pre-aggregated to one row per customer and category before joining to customers. This keeps
    a shared walk-in account from skewing the join, and avoids a distinct count of buyers.
    """
    facts = sale_line_facts(sales, lines, products)
    per_customer = line_totals(
        facts, "customer_id", "category", tasks=estimate_num_tasks(lines)
    )
    return (
        per_customer.join(
            customers.select("customer_id", "segment"), "customer_id", "left"
        )
        .groupBy("segment", "category")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
            F.count("customer_id").alias("buyers"),
        )
    )


def _order_measures(amount_alias: str) -> list[Column]:
    return [
        sum_money("total_amount").alias(amount_alias),
        F.count("*").alias("total_orders"),
        mean("total_amount").alias("avg_order_value"),
    ]


def _total_quantity() -> Column:
    return total(finite_or_null(F.col("quantity"))).alias("total_quantity")


def _total_revenue() -> Column:
    return total(finite_or_null(F.col("quantity")) * F.col("unit_price")).alias(
        "total_revenue"
    )


def _distinct_orders() -> Column:
    return F.count_distinct("sale_id").alias("total_orders")
