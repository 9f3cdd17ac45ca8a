"""Calendar columns and report filters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import calendar


@dataclass(frozen=True)
class SaleFilter:
    """Filter criteria for sales. Both dates are inclusive whole days; None means no restriction."""

    start: date | None = None
    end: date | None = None
    store: str | None = None
    payment: str | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        # Compare the raw timestamp rather than its date to allow predicate pushdown.
        if self.start is not None:
            sales = sales.filter(f"sale_datetime >= TIMESTAMP_NTZ '{self.start}'")
        if self.end is not None and self.end < date.max:
            sales = sales.filter(
                f"sale_datetime < TIMESTAMP_NTZ '{self.end + timedelta(days=1)}'"
            )
        if self.store is not None:
            sales = sales.filter(F.col("store_id") == self.store)
        if self.payment is not None:
            sales = sales.filter(F.col("payment_type") == self.payment)
        return sales


@dataclass(frozen=True)
class Period:
    """Optional year and month filters. A month without a year matches that month in every year."""

    year: int | None = None
    month: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter rows on their `sale_year` and `sale_month` columns."""
        if self.year is not None:
            df = df.filter(F.col("sale_year") == self.year)
        if self.month is not None:
            df = df.filter(F.col("sale_month") == self.month)
        return df


def with_sale_calendar(sales: DataFrame) -> DataFrame:
    sale_date = F.to_date("sale_datetime")
    return sales.withColumns(
        {
            "sale_date": sale_date,
            "sale_hour": F.hour("sale_datetime"),
            "weekday_name": calendar.weekday_name(sale_date),
            "sale_month": F.month(sale_date),
            "sale_year": F.year(sale_date),
        }
    )


def with_period_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            "sale_year": F.year("sale_date"),
            "sale_month": F.month("sale_date"),
            "month_name": calendar.month_name("sale_date"),
            "sale_quarter": F.quarter("sale_date"),
        }
    )


def filter_domains(sales: DataFrame) -> DataFrame:
    """Return the available values for each filter in display order, using a single scan of `sales`."""
    dimensions = sales.selectExpr(
        "store_id", "payment_type", "to_date(sale_datetime) AS day"
    )
    options = dimensions.distinct().selectExpr("""stack(6,
            'store', store_id, 0,
            'payment', payment_type, 0,
            'year', string(year(day)), year(day),
            'month', string(month(day)), month(day),
            'first_date', string(day), unix_date(day),
            'last_date', string(day), -unix_date(day)
        ) AS (filter_name, option_value, sort_number)""")
    display_order = Window.partitionBy("filter_name").orderBy(
        "sort_number", "option_value"
    )
    return (
        options.filter("option_value IS NOT NULL")
        .distinct()
        .withColumn("option_position", F.row_number().over(display_order))
        .filter("option_position = 1 OR filter_name NOT IN ('first_date', 'last_date')")
        .drop("sort_number")
    )
