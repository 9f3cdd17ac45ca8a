"""Sales queries: marts, reports, statistics and data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import marts as mart_jobs
from tillworks.jobs import reports as report_jobs
from tillworks.operators import (
    allocation,
    filters,
    history,
    marts,
    merchandising,
    messages,
    quality,
    reports,
    statistics,
    store_series,
    upsert,
)
from tillworks.operators.filters import (
    Period,
    SaleFilter,
    with_period_calendar,
    with_sale_calendar,
)
from tillworks.operators.relational import union_all
from tillworks.schemas import ENTITIES, PRODUCTS, SALE_LINES, SALES, to_ddl
from tillworks.scratch import materialize, new_scratch_path
from tillworks.session import map_concurrently
from tillworks.sources.tables import Tables

DECEMBERS = Period(month=12)
WEST_CARD_SALES = SaleFilter(date(2024, 1, 1), date(2024, 6, 30), "STORE-WE", "Tarjeta")


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, orders, average order value, distinct customers and items per day."""
    return marts.daily_sales_summary(Tables(spark, folder).sales)


def store_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, orders, average order value, items and distinct customers per store."""
    return marts.store_analysis(Tables(spark, folder).sales)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 products by revenue."""
    tables = Tables(spark, folder)
    return marts.top_products(tables.sales, tables.lines)


def customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by total spend."""
    return marts.customer_analysis(Tables(spark, folder).sales)


def category_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, quantity and orders per category and subcategory."""
    tables = Tables(spark, folder)
    return marts.category_analysis(tables.sales, tables.lines, tables.products)


def segment_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, orders and buyers per customer segment and product category."""
    tables = Tables(spark, folder)
    return marts.segment_category_sales(
        tables.sales, tables.lines, tables.products, tables.customers
    )


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five marts and return an audit row for each, or no rows if there are no sales."""
    tables = Tables(spark, folder)
    if tables.sales.isEmpty():
        return spark.createDataFrame([], to_ddl(mart_jobs.AUDIT))
    return mart_jobs.refresh_marts(tables, new_scratch_path(spark, "marts"))


def sale_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sale lines with their header and category, partitioned by month, and return the rows."""
    return mart_jobs.refresh_line_facts(
        Tables(spark, folder), new_scratch_path(spark, "marts")
    )


def historical_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the historical report and return its KPIs for every year and month filter combination."""
    tables = Tables(spark, folder)
    marts_path = new_scratch_path(spark, "marts")
    map_concurrently(
        spark,
        lambda mart: mart.table(spark, marts_path).replace(mart.build(tables)),
        (mart_jobs.DAILY, mart_jobs.STORES),
    )
    output_path = new_scratch_path(spark, "report")
    return report_jobs.historical_report(
        spark, tables.sales, marts_path, output_path, Period()
    )


def monthly_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per calendar month and store."""
    return reports.monthly_sales_by_store(Tables(spark, folder).sales)


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and share of the total per quarter, aggregated across years."""
    return reports.quarterly_sales(daily_sales_summary(spark, folder))


def store_metric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metric-by-store matrix and return its cells."""
    output_path = new_scratch_path(spark, "report")
    return report_jobs.write_store_metric_matrix(
        store_analysis(spark, folder), output_path
    )


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stores by sales."""
    return reports.top_stores(store_analysis(spark, folder))


def describe_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute descriptive statistics for the daily mart's numeric columns."""
    daily = with_period_calendar(daily_sales_summary(spark, folder))
    return statistics.describe(daily, statistics.DAILY_MEASURES)


def export_daily_summary(
    spark: SparkSession, folder: str, period: Period = DECEMBERS
) -> DataFrame:
    """Export a period of the daily mart as CSV and return the exported rows."""
    daily = daily_sales_summary(spark, folder)
    return report_jobs.export_days(
        daily, new_scratch_path(spark, "report"), period
    ).rows


def export_filtered_sales(
    spark: SparkSession, folder: str, selection: SaleFilter = WEST_CARD_SALES
) -> DataFrame:
    """Export the sales matching `selection` as CSV and return the exported rows."""
    sales = Tables(spark, folder).sales
    return report_jobs.export_sales(
        sales, new_scratch_path(spark, "report"), selection
    ).rows


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for every store and payment type filter combination."""
    return reports.sales_kpis(Tables(spark, folder).sales)


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and orders per day, omitting days with no sales."""
    return reports.sales_by_day(Tables(spark, folder).sales)


def sales_by_hour_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per hour of day and store, omitting combinations with no sales."""
    return reports.aggregate_sales_by_hour_store(Tables(spark, folder).sales)


def hour_store_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hour-by-store revenue matrix and return its cells, filling empty ones with 0."""
    output_path = new_scratch_path(spark, "report")
    return report_jobs.write_hour_store_matrix(Tables(spark, folder).sales, output_path)


def store_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Export revenue, orders, items and share per store, and return the exported rows."""
    output_path = new_scratch_path(spark, "report")
    return report_jobs.export_store_breakdown(
        Tables(spark, folder).sales, output_path
    ).rows


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Export revenue and orders per payment type, and return the exported rows."""
    output_path = new_scratch_path(spark, "report")
    return report_jobs.export_payment_breakdown(
        Tables(spark, folder).sales, output_path
    ).rows


def weekday_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and orders per day of the week."""
    return reports.weekday_breakdown(Tables(spark, folder).sales)


def column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each numeric sale column."""
    sales = with_sale_calendar(Tables(spark, folder).sales)
    return statistics.compute_column_statistics(sales, statistics.SALE_MEASURES)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between the numeric sale columns."""
    sales = with_sale_calendar(Tables(spark, folder).sales)
    return statistics.compute_correlation_matrix(sales, statistics.SALE_MEASURES)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for each report filter."""
    return filters.filter_domains(Tables(spark, folder).sales)


def recent_sales_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recently inserted sales, overall and per store, out of the latest 5,000."""
    return reports.build_sales_listings_by_store(
        reports.get_latest_sales(Tables(spark, folder).sales)
    )


def latest_sales_views(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live report's metrics for the 5,000 most recently inserted sales as a batch query."""
    return reports.build_sales_views(
        reports.get_latest_sales(Tables(spark, folder).sales)
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and spend for customer cohorts defined by first purchase month."""
    return merchandising.customer_cohorts(Tables(spark, folder).sales)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's stock value and its stock cover at the last four weeks' sales rate."""
    tables = Tables(spark, folder)
    return merchandising.stock_cover(tables.products, tables.sales, tables.lines)


def margins_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored or streamed line's margin and price gap from the catalogue as of the sale time."""
    tables = Tables(spark, folder)
    sales, lines = (
        upsert.apply_changes(
            tables.entity(entity),
            messages.decode_entity_changes(tables.entity_messages, entity),
            entity,
        )
        for entity in (SALES, SALE_LINES)
    )
    initial_states = history.build_initial_states(tables.products, PRODUCTS)
    changes = materialize(
        messages.decode_entity_changes(tables.entity_messages, PRODUCTS), "changes"
    )
    states = initial_states.unionByName(
        history.replay(initial_states, changes, PRODUCTS)
    )
    return merchandising.margins(sales, lines, history.versions(states, PRODUCTS))


def store_sales_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies in each store's daily revenue relative to its previous four weeks."""
    return store_series.detect_anomalies(
        store_series.daily_revenue(Tables(spark, folder).sales)
    )


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity table's row count and the share of rows with no nulls."""
    tables = Tables(spark, folder)
    return union_all(
        quality.completeness(
            tables.entity(entity).drop(*entity.bookkeeping)
        ).selectExpr(f"'{entity.table}' AS table_name", "*")
        for entity in ENTITIES
    )


def reconcile_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales whose header totals don't match their lines."""
    tables = Tables(spark, folder)
    return quality.find_mismatched_totals(tables.sales, tables.lines)


def allocate_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each sale's discount, tax and total across its lines, reconciling to the cent."""
    tables = Tables(spark, folder)
    return allocation.allocate_totals(
        tables.sales, tables.lines, bucketed=tables.is_bucketed
    )


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values that are missing from the referenced table."""
    tables = Tables(spark, folder)
    return quality.find_dangling_ids(
        tables.sales, tables.lines, tables.products, tables.customers, tables.documents
    )
