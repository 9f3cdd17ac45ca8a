"""Merchandising metrics: margins, stock cover and customer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing
from tillworks.functions.calendar import ntz_to_unix_micros
from tillworks.functions.measures import sum_money
from tillworks.operators.relational import with_preceding_max, with_range_buckets
from tillworks.schemas import MONEY_TOTAL
from tillworks.scratch import materialize

COVER_DAYS = 28

_UNITS = "decimal(28,4)"


def margins(
    sales: DataFrame, lines: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Compute each dated line's margin and list price gap from the product version at the time of sale.

    The as-of join unions lines and versions into one timeline per product, so a best seller with many
    versions costs lines + versions rows, not lines * versions. Lines without a matching version are kept.
    """
    dated_lines = lines.join(
        sales.filter("sale_datetime IS NOT NULL").select("sale_id", "sale_datetime"),
        "sale_id",
    )
    sale_events = dated_lines.drop("gross_amount", "line_discount").withColumn(
        "moment", ntz_to_unix_micros("sale_datetime")
    )
    version_events = product_versions.selectExpr(
        "product_id",
        f"coalesce(unix_micros(valid_from), {-(2**62)}L) AS moment",
        "struct(version, unit_price, unit_cost) AS listing",
    )
    timeline = materialize(
        sale_events.unionByName(version_events, allowMissingColumns=True), "timeline"
    )
    bucketed = with_range_buckets(timeline.filter("product_id IS NOT NULL"), "moment")
    matched = with_preceding_max(
        bucketed, "struct(moment, listing IS NULL)", ["listing"], group=["product_id"]
    )
    all_events = matched.unionByName(
        timeline.filter("product_id IS NULL"), allowMissingColumns=True
    )
    return all_events.filter("listing IS NULL").selectExpr(
        "sale_id",
        "line_n",
        "sale_datetime",
        "product_id",
        "listing_before.version AS product_version",
        "unit_price",
        "listing_before.unit_price AS list_price",
        "listing_before.unit_cost",
        "net_amount",
        f"{_plus_quantity_times('0', 'unit_price - listing_before.unit_price')} AS price_gap",
        f"{_plus_quantity_times('net_amount', '-listing_before.unit_cost')} AS margin",
    )


def stock_cover(
    products: DataFrame, sales: DataFrame, lines: DataFrame, days: int = COVER_DAYS
) -> DataFrame:
    """Compare each product's stock with its units sold in the `days` up to the latest sale in the data."""
    sale_dates = sales.filter("sale_datetime IS NOT NULL").selectExpr(
        "sale_id", "to_date(sale_datetime) AS day"
    )
    is_recent = F.date_diff(sale_dates.select(F.max("day")).scalar(), "day") < days
    product_sales = (
        lines.selectExpr(
            "sale_id", "product_id", f"try_cast(quantity AS {_UNITS}) AS units"
        )
        .join(sale_dates.withColumn("is_recent", is_recent), "sale_id")
        .groupBy("product_id")
        .agg(
            F.expr("sum(units) FILTER (WHERE is_recent) AS units"),
            F.expr("max(day) FILTER (WHERE units > 0) AS last_sold"),
        )
    )
    return products.join(product_sales, "product_id", "left").selectExpr(
        "product_id",
        "supplier_code",
        "stock",
        f"try_cast(coalesce(units, 0) AS {_UNITS}) AS units_sold",
        "last_sold",
        f"if(units_sold > 0, {days}D * stock / double(units_sold), NULL) AS days_of_cover",
        f"try_cast(stock * unit_cost AS {MONEY_TOTAL}) AS stock_value",
        """CASE WHEN stock IS NULL THEN 'unknown'
                WHEN units_sold <= 0 THEN 'idle'
                WHEN stock < units_sold THEN 'short'
                ELSE 'covered' END AS status""",
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention, orders and revenue for customer cohorts defined by first purchase month."""
    customer_months = (
        sales.dropna(subset=["customer_id", "sale_datetime"])
        .groupBy(
            "customer_id", F.trunc(F.to_date("sale_datetime"), "month").alias("month")
        )
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    # Customers and cohorts each have one row per month, so the partitions of both windows stay small.
    activity = (
        customer_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("spent"),
        )
    )
    activity = materialize(activity, "cohorts")
    month_spine = (
        activity.filter("month = cohort_month")
        .selectExpr("cohort_month", "active AS cohort_size")
        .withColumn("last", activity.select(F.max("month")).scalar())
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last, cohort_month)))) AS months_since",
        )
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    cumulative_revenue = (
        "sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return month_spine.join(activity, ["cohort_month", "month"], "left").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "coalesce(active, 0) AS active_customers",
        "coalesce(orders, 0) AS orders",
        "coalesce(active, 0) / cohort_size AS retention_rate",
        f"cast(coalesce(spent, 0) AS {MONEY_TOTAL}) AS revenue",
        f"cast({cumulative_revenue} AS {MONEY_TOTAL}) AS cumulative_revenue",
    )


def _plus_quantity_times(base: str, amount: str) -> str:
    """Build SQL for `base + amount * quantity` to the cent, exact for the quantity's shortest decimal form.

    No decimal type can represent every double, so the digits are multiplied as integers and the exponent
    is reapplied through a string in scientific notation.
    """
    mantissa = "substring_index(string(quantity), 'E', 1)"
    digits = f"try_cast(replace({mantissa}, '.') AS decimal(18,0))"
    exponent = "coalesce(try_cast(split_part(string(quantity), 'E', 2) AS int), 0)"
    scale = f"length(split_part({mantissa}, '.', 2))"
    cents = f"cast(({amount}) * 100 AS decimal(19,0))"
    product = (
        f"concat(string({cents} * {digits}), 'E', string({exponent} - {scale} - 2))"
    )
    high_scale, low_scale = (
        parsing.to_decimal(product, dtype)
        for dtype in ("decimal(37,20)", "decimal(37,10)")
    )
    return f"coalesce(try_cast({base} + {high_scale} AS {MONEY_TOTAL}), try_cast({base} + {low_scale} AS {MONEY_TOTAL}))"
