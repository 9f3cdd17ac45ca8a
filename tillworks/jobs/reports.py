"""User-facing reports and exports: the historical report and filtered sales reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import MissingInputError
from tillworks.jobs.marts import DAILY, STORES
from tillworks.operators import reports, statistics
from tillworks.operators.filters import (
    Period,
    SaleFilter,
    with_period_calendar,
    with_sale_calendar,
)
from tillworks.operators.matrices import StoreMatrix
from tillworks.schemas import SALES
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.exports import Export, export_csv, export_parquet


def historical_report(
    spark: SparkSession, sales: DataFrame, marts_dir: str, output: str, period: Period
) -> DataFrame:
    """Write the views and exports for a period and return the KPIs for all periods.

    The store mart has no dates, so the store views always cover the full history. Only the monthly
    view reads `sales`; it is filtered by year alone and includes every month of that year.
    """
    daily, stores = (mart.table(spark, marts_dir).read() for mart in (DAILY, STORES))
    if daily.isEmpty():
        raise MissingInputError(f"The daily mart in {marts_dir} is empty.")
    filtered_daily = period.apply(with_period_calendar(daily))
    views = {
        "monthly_sales_by_store": Period(period.year).apply(
            reports.monthly_sales_by_store(sales)
        ),
        "quarterly_sales": reports.quarterly_sales(filtered_daily),
        "top_stores": reports.top_stores(stores),
        "daily_statistics": statistics.describe(
            filtered_daily, statistics.DAILY_MEASURES
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(export_parquet, view, f"{output}/{name}")
            for name, view in views.items()
        ),
        partial(write_store_metric_matrix, stores, output),
        partial(export_days, daily, output, period),
        partial(
            export_csv,
            stores.orderBy(F.desc("total_sales")),
            f"{output}/store_analysis",
        ),
    )
    return reports.compute_period_kpis(daily)


def sales_report(sales: DataFrame, output: str, selection: SaleFilter) -> DataFrame:
    """Export the filtered sales and their breakdowns, and return their KPIs."""
    filtered = selection.apply(sales)
    weekday_sales = reports.weekday_breakdown(filtered).orderBy("weekday_number")
    run_concurrently(
        sales.sparkSession,
        partial(export_sales, sales, output, selection),
        partial(export_store_breakdown, filtered, output),
        partial(export_payment_breakdown, filtered, output),
        partial(export_csv, weekday_sales, f"{output}/weekday_breakdown"),
        partial(
            export_csv,
            reports.sales_by_day(filtered).orderBy("sale_date"),
            f"{output}/sales_by_day",
        ),
        partial(write_hour_store_matrix, filtered, output),
    )
    return reports.sales_kpis(filtered)


def export_days(daily: DataFrame, output: str, period: Period) -> Export:
    filtered_daily = period.apply(with_period_calendar(daily))
    return export_csv(
        filtered_daily.orderBy("sale_date"), f"{output}/daily_sales_summary"
    )


def export_sales(sales: DataFrame, output: str, selection: SaleFilter) -> Export:
    filtered = selection.apply(sales).selectExpr(*SALES.columns)
    return export_csv(with_sale_calendar(filtered), f"{output}/sales")


def export_store_breakdown(sales: DataFrame, output: str) -> Export:
    return export_csv(
        reports.store_breakdown(sales).orderBy("store_id"), f"{output}/store_breakdown"
    )


def export_payment_breakdown(sales: DataFrame, output: str) -> Export:
    return export_csv(
        reports.payment_breakdown(sales).orderBy("payment_type"),
        f"{output}/payment_breakdown",
    )


def write_store_metric_matrix(stores: DataFrame, output: str) -> DataFrame:
    """Write the store mart with one row per metric and one column per store; return its cells."""
    cells = reports.unpivot_store_metrics(stores)
    return _write_matrix(
        cells, "metric", "cell_value", f"{output}/store_metric_matrix", None
    )


def write_hour_store_matrix(sales: DataFrame, output: str) -> DataFrame:
    """Write revenue with one row per hour of day and one column per store; return its cells."""
    cells = reports.aggregate_sales_by_hour_store(sales)
    return _write_matrix(
        cells, "sale_hour", "revenue", f"{output}/hour_store_matrix", 0
    )


def _write_matrix(
    cells: DataFrame, row_col: str, value_col: str, path: str, fill_value: int | None
) -> DataFrame:
    cells = materialize(cells, "cells")
    matrix = StoreMatrix.of(cells, row_col, value_col)
    return matrix.cells(export_parquet(matrix.wide(cells, fill_value), path))
