"""Views for the historical and live sales reports.

Each view aggregates the sales once. Shares, cubes and rankings are computed from that aggregate, whose
size depends only on the date range and the number of stores and payment types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import calendar
from tillworks.functions.measures import sum_money, safe_divide, rounded_quotient, total
from tillworks.operators.filters import with_period_calendar
from tillworks.operators.relational import top_k, top_k_per_group

LATEST_SALES = 5_000
LISTED_SALES = 100

_STORE_METRICS = ("total_sales", "total_orders", "avg_order_value")
_LISTING_COLUMNS = (
    "sale_id",
    "sale_datetime",
    "store_id",
    "payment_type",
    "total_amount",
    "items_count",
)


def compute_period_kpis(daily_mart: DataFrame) -> DataFrame:
    """Compute KPIs from the daily mart for every combination of year and month filters; null means "all".

    Days are weighted equally in the average, and each customer is counted once per day.
    """
    return _cube_by_filters(
        with_period_calendar(daily_mart),
        ["sale_year", "sale_month"],
        F.count("*").alias("days"),
        sum_money("total_sales").alias("total_sales"),
        total("total_orders").alias("total_orders"),
        F.avg("avg_order_value").alias("avg_daily_order_value"),
        total("total_customers").alias("customer_days"),
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of store and payment type filters; null means "all"."""
    filter_cols = ["store_id", "payment_type"]
    kpis = _cube_by_filters(
        _compute_subtotals(sales, *filter_cols), filter_cols, *_subtotal_rollup_exprs()
    )
    return kpis.select(
        *filter_cols, "revenue", "orders", avg_order_value_expr(), "total_items"
    )


def build_sales_views(sales: DataFrame) -> DataFrame:
    """Aggregate sales overall and by day, hour and store, store, payment type and weekday.

    Returns one row per `view_name` and `bucket`. A sale is excluded from any view where its grouping key is null.
    """
    views = explode_view_buckets(
        _compute_subtotals(sales, *get_view_grouping_keys())
    ).groupBy("view_name", "bucket")
    return views.agg(*_subtotal_rollup_exprs()).select("*", avg_order_value_expr())


def get_view_grouping_keys() -> list[Column | str]:
    """Return the grouping keys for the finest grain that `build_sales_views` needs."""
    return [
        F.to_date("sale_datetime").alias("day"),
        F.hour("sale_datetime").alias("hour"),
        "store_id",
        "payment_type",
    ]


def explode_view_buckets(subtotals: DataFrame) -> DataFrame:
    """Explode each `get_view_grouping_keys` group into one row per `view_name` and `bucket` it contributes to."""
    buckets = subtotals.selectExpr(
        "*",
        """stack(6,
            'total', 'all',
            'day', string(day),
            'hour_store', concat(lpad(hour, 2, '0'), ' ', store_id),
            'store', store_id,
            'payment', payment_type,
            'weekday', date_format(day, 'EEEE')
        ) AS (view_name, bucket)""",
    )
    return buckets.filter("bucket IS NOT NULL")


def sales_by_day(sales: DataFrame) -> DataFrame:
    dated_sales = sales.filter("sale_datetime IS NOT NULL")
    daily_totals = _compute_subtotals(
        dated_sales, F.to_date("sale_datetime").alias("sale_date")
    )
    return daily_totals.select("sale_date", "revenue", "orders")


def aggregate_sales_by_hour_store(sales: DataFrame) -> DataFrame:
    """Sum revenue by hour of day and store across all dates."""
    filtered_sales = sales.filter("sale_datetime IS NOT NULL AND store_id IS NOT NULL")
    hourly_totals = _compute_subtotals(
        filtered_sales, F.hour("sale_datetime").alias("sale_hour"), "store_id"
    )
    return hourly_totals.select("sale_hour", "store_id", "revenue")


def monthly_sales_by_store(sales: DataFrame) -> DataFrame:
    keys = ["sale_year", "sale_month", "store_id"]
    sales_with_month = sales.withColumns(
        {"sale_year": F.year("sale_datetime"), "sale_month": F.month("sale_datetime")}
    )
    month_name = calendar.spanish_month_name(F.col("sale_month")).alias("month_name")
    return sales_with_month.groupBy(*keys).agg(
        month_name, sum_money("total_amount").alias("total_sales")
    )


def quarterly_sales(daily_mart: DataFrame) -> DataFrame:
    """Sum the daily mart's sales by quarter across all years, with each quarter's share of the total."""
    quarterly_totals = (
        daily_mart.filter("sale_date IS NOT NULL")
        .groupBy(F.expr("concat('Q', quarter(sale_date))").alias("quarter_name"))
        .agg(sum_money("total_sales").alias("total_sales"))
    )
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return quarterly_totals.withColumn(
        "share_percentage", safe_divide(100 * F.col("total_sales"), grand_total)
    )


def unpivot_store_metrics(store_mart: DataFrame) -> DataFrame:
    """Unpivot the store mart to one row per metric and store."""
    metrics = store_mart.select(
        "store_id", *(F.col(name).cast("double") for name in _STORE_METRICS)
    )
    unpivoted = metrics.unpivot(
        "store_id", list(_STORE_METRICS), "metric", "cell_value"
    )
    return unpivoted.select("metric", "store_id", "cell_value")


def top_stores(store_mart: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("total_sales"), F.asc_nulls_last("store_id")]
    return top_k(store_mart.select("store_id", *_STORE_METRICS), k, order, "sales_rank")


def store_breakdown(sales: DataFrame) -> DataFrame:
    store_totals = _aggregate_sales_by(
        sales, "store_id", total("items_count").alias("total_items")
    )
    return (
        store_totals.withColumn(
            "all_sales", F.expr("cast(sum(total_sales) OVER () AS decimal(28,2))")
        )
        .withColumn(
            "share_percentage", rounded_quotient("100 * total_sales", "all_sales")
        )
        .drop("all_sales")
    )


def payment_breakdown(sales: DataFrame) -> DataFrame:
    return _aggregate_sales_by(sales, "payment_type")


def weekday_breakdown(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day of the week, where Monday is 1."""
    sales_with_weekday = sales.withColumn(
        "weekday_number", F.weekday("sale_datetime") + 1
    )
    reference_date = F.expr(
        "date_add(DATE '2023-12-31', weekday_number)"
    )  # 2023-12-31 is a Sunday.
    return _aggregate_sales_by(sales_with_weekday, "weekday_number").select(
        "weekday_number",
        calendar.weekday_name(reference_date).alias("weekday_name"),
        "total_sales",
        "priced_orders",
        "avg_order_value",
    )


def get_latest_sales(sales: DataFrame, n: int = LATEST_SALES) -> DataFrame:
    """Return the `n` most recently ingested sales, regardless of event time."""
    return sales.orderBy(*_newest_first()).limit(n)


def build_sales_listing(latest_sales: DataFrame, n: int = LISTED_SALES) -> DataFrame:
    ranked = top_k(latest_sales, n, _newest_first(), "list_position")
    return ranked.selectExpr("list_position", *_LISTING_COLUMNS)


def build_sales_listings_by_store(
    latest_sales: DataFrame, n: int = LISTED_SALES
) -> DataFrame:
    """Return the `build_sales_listing` result for each `store_filter`; null means all stores."""
    exploded = latest_sales.selectExpr(
        "*", "explode(array_distinct(array(NULL, store_id))) AS store_filter"
    )
    ranked = top_k_per_group(
        exploded, ["store_filter"], n, _newest_first(), "list_position"
    )
    return ranked.selectExpr("store_filter", "list_position", *_LISTING_COLUMNS)


def _newest_first() -> list[Column]:
    return [F.desc("ingest_seq"), F.asc("sale_id")]


def _compute_subtotals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute additive measures that can be rolled up to any coarser grain."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.count("total_amount").alias("priced_orders"),
        sum_money("total_amount").alias("revenue"),
        total("items_count").alias("total_items"),
    )


def _subtotal_rollup_exprs() -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        F.sum("priced_orders").alias("priced_orders"),
        sum_money("revenue").alias("revenue"),
        F.sum("total_items").alias("total_items"),
    ]


def avg_order_value_expr() -> Column:
    return safe_divide(F.col("revenue"), F.col("priced_orders")).alias(
        "avg_order_value"
    )


def _cube_by_filters(
    df: DataFrame, filter_cols: list[str], *measures: Column
) -> DataFrame:
    """Cube by `filter_cols`, dropping groups for null source values so that null always means "not filtered"."""
    selectable_sql = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in filter_cols
    )
    cube = df.cube(*filter_cols).agg(
        *measures, F.expr(f"{selectable_sql} AS selectable")
    )
    return cube.filter("selectable").drop("selectable")


def _aggregate_sales_by(
    sales: DataFrame, key: str, *extra_measures: Column
) -> DataFrame:
    total_sales_sql = "cast(sum(total_amount) AS decimal(28,2))"
    return (
        sales.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            sum_money("total_amount").alias("total_sales"),
            F.count("total_amount").alias("priced_orders"),
            rounded_quotient(total_sales_sql, "count(total_amount)").alias(
                "avg_order_value"
            ),
            *extra_measures,
        )
    )
