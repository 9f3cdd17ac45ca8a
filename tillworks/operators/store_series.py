"""Anomaly detection and forecasting on each store's daily revenue time series.

Sales are aggregated once. All later steps use one row per store and calendar day, so window sizes
are bounded by the length of the history rather than by sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.measures import sum_money
from tillworks.schemas import MONEY_TOTAL
from tillworks.scratch import materialize

BASELINE_DAYS = 28
ALERT_Z_SCORE = 3
FORECAST_DAYS = 28

_STORE_WINDOW = "OVER (PARTITION BY store_id)"
_CALIBRATION_DAYS = 182
_OUTLIER_QUANTILE = 0.99


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return daily revenue from each store's first sale to the last sale overall, filling gaps with 0."""
    daily_totals = materialize(
        sales.dropna(subset=["sale_datetime", "store_id"])
        .groupBy("store_id", F.to_date("sale_datetime").alias("sale_date"))
        .agg(sum_money("total_amount").alias("revenue")),
        "daily-revenue",
    )
    date_spine = (
        daily_totals.groupBy("store_id")
        .agg(
            F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
        )
        .selectExpr("store_id", "first_day", "max(last_day) OVER () AS last_day")
        .selectExpr(
            "store_id",
            "last_day",
            "explode(sequence(first_day, last_day)) AS sale_date",
        )
    )
    return date_spine.join(daily_totals, ["store_id", "sale_date"], "left").selectExpr(
        "store_id",
        "sale_date",
        f"coalesce(revenue, cast(0 AS {MONEY_TOTAL})) AS revenue",
        "datediff(last_day, sale_date) AS days_ago",
    )


def detect_anomalies(
    series: DataFrame, days: int = BASELINE_DAYS, z_threshold: float = ALERT_Z_SCORE
) -> DataFrame:
    """Return the days more than `z_threshold` standard deviations from the mean of the preceding `days`."""
    baseline_window = (
        Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-days, -1)
    )
    with_baseline = series.select(
        "store_id",
        "sale_date",
        "revenue",
        (F.sum("revenue").over(baseline_window).cast("double") / days).alias(
            "baseline_mean"
        ),
        F.when(
            F.count("*").over(baseline_window) == days,
            F.stddev("revenue").over(baseline_window),
        ).alias("baseline_std"),
    )
    return with_baseline.selectExpr(
        "*", "try_divide(revenue - baseline_mean, baseline_std) AS z_score"
    ).filter(F.abs("z_score") > z_threshold)


def backtest(series: DataFrame, holdout_days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the last `holdout_days` from earlier data, alongside actuals and a seasonal naive baseline.

    The forecast multiplies the store's linear trend, its day-of-week factor and a monthly factor shared
    by all stores, each fitted after adjusting for the others. The baseline repeats the last training week.
    """
    in_last_week = f"days_ago BETWEEN {holdout_days} AND {holdout_days + 6}"
    weekday_window = "OVER (PARTITION BY store_id, weekday(sale_date))"
    month_window = "OVER (PARTITION BY month(sale_date))"
    calibration_ratio = f"if(days_ago < {holdout_days + _CALIBRATION_DAYS}, try_divide(seen, fitted), NULL)"
    steps = (
        ("seen", f"if(days_ago < {holdout_days}, NULL, greatest(double(revenue), 0))"),
        # Cap outliers so that a single large sale does not distort the trend.
        ("ceiling", f"percentile(seen, {_OUTLIER_QUANTILE}) {_STORE_WINDOW}"),
        ("seen", "if(seen > ceiling, ceiling, seen)"),
        ("trend", _linear_trend_sql("seen")),
        ("rhythm", _seasonal_factor_sql("trend", weekday_window)),
        ("season", _seasonal_factor_sql("trend * rhythm", month_window)),
        (
            "fitted",
            _linear_trend_sql("try_divide(seen, rhythm * season)")
            + " * rhythm * season",
        ),
        # Daily revenue is skewed, and the median, not the mean, minimizes absolute error.
        (
            "predicted_sales",
            f"fitted * coalesce(percentile({calibration_ratio}, 0.5) {_STORE_WINDOW}, 1)",
        ),
        (
            "baseline_sales",
            f"coalesce(max(if({in_last_week}, revenue, NULL)) {weekday_window}, 0)",
        ),
    )
    for name, expression in steps:
        series = series.withColumn(name, F.expr(expression))
    return series.filter("seen IS NULL AND ceiling IS NOT NULL").selectExpr(
        "store_id",
        "sale_date",
        "revenue AS actual_sales",
        "baseline_sales",
        "predicted_sales",
    )


def compute_backtest_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the total absolute errors of the forecast and the baseline."""
    return predictions.selectExpr(
        "count(*) AS store_days",
        "sum(abs(predicted_sales - actual_sales)) AS forecast_error",
        "double(sum(abs(baseline_sales - actual_sales))) AS baseline_error",
    )


def _linear_trend_sql(value: str) -> str:
    """Build SQL for each store's least-squares trend of `value`, or its mean with under 28 days of data."""
    trend = (
        f"regr_intercept({value}, days_ago) {_STORE_WINDOW}"
        f" + regr_slope({value}, days_ago) {_STORE_WINDOW} * days_ago"
    )
    return f"greatest(if(count({value}) {_STORE_WINDOW} >= 28, {trend}, avg({value}) {_STORE_WINDOW}), 0)"


def _seasonal_factor_sql(fitted: str, window: str) -> str:
    """Build SQL for the ratio of observed to `fitted` revenue over `window`."""
    expected = f"sum(if(seen IS NULL, NULL, {fitted})) {window}"
    return f"coalesce(try_divide(sum(seen) {window}, {expected}), 1)"
