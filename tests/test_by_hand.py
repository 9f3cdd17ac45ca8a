"""Tests against hand-computed results, covering nulls and ties. Most use the corner shop sample dataset."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.corner_shop import (
    MONDAY_EVENING,
    MONDAY_MORNING,
    SUNDAY,
    TUESDAY,
    write_sample_tables,
)
from tests.support import assert_same_rows, make_df
from tillworks import plans
from tillworks.operators import graph, merchandising, store_series
from tillworks.schemas import SALES

NO_CATEGORY = "Sin categoría"
WIDTH = 2.00001 / 20

EXPECTED = {
    "daily_sales_summary": [
        (None, 0, 1, 0, 1, 4),
        (SUNDAY.date(), -5, 1, -5, 1, 1),
        (MONDAY_MORNING.date(), 20.01, 3, 10.005, 1, 5),
        (TUESDAY.date(), 20.01, 1, 20.01, 1, 1),
    ],
    "sales_by_day": [
        (SUNDAY.date(), -5, 1),
        (MONDAY_MORNING.date(), 20.01, 3),
        (TUESDAY.date(), 20.01, 1),
    ],
    "store_analysis": [
        (None, 20.01, 1, 20.01, 1, 1),
        ("A", 20.01, 3, 6.67, 9, 2),
        ("B", -5, 1, -5, 1, 1),
        ("a", 0, 1, None, 0, 0),
    ],
    "top_stores": [
        (1, "A", 20.01, 3, 6.67),
        (2, None, 20.01, 1, 20.01),
        (3, "a", 0, 1, None),
        (4, "B", -5, 1, -5),
    ],
    "store_metric_matrix": [
        (metric, store, value)
        for metric, values in {
            "total_sales": (20.01, 20.01, -5, 0),
            "total_orders": (1, 3, 1, 1),
            "avg_order_value": (20.01, 6.67, -5, None),
        }.items()
        for store, value in zip((None, "A", "B", "a"), values)
    ],
    "top_products": [
        (1, 10, 6, 9, 2),
        (2, 20, 4.5, 9, 2),
        (3, 30, 0, 0, 1),
        (4, None, 1, 0, 1),
        (5, 99, -1, -1, 1),
    ],
    "customer_analysis": [
        (1, 0, 20.01, 2, 10.005, MONDAY_MORNING, MONDAY_EVENING, 1),
        (2, 1, 20.01, 1, 20.01, TUESDAY, TUESDAY, 0),
        (3, None, 0, 1, None, MONDAY_EVENING, MONDAY_EVENING, 1),
        (4, 7, -5, 2, -2.5, SUNDAY, SUNDAY, 2),
    ],
    "category_analysis": [("Food", "Drinks", 18, 10.5, 3), (None, "Drinks", 0, 0, 1)],
    "monthly_sales_by_store": [
        (None, None, "A", None, 0),
        (2023, 1, "B", "Enero", -5),
        (2024, 1, "A", "Enero", 20.01),
        (2024, 1, "a", "Enero", 0),
        (2024, 4, None, "Abril", 20.01),
    ],
    "historical_report": [
        (None, None, 4, 35.02, 6, 25.015 / 4, 4),
        (None, 1, 2, 15.01, 4, 5.005 / 2, 2),
        (None, 4, 1, 20.01, 1, 20.01, 1),
        (2023, None, 1, -5, 1, -5, 1),
        (2023, 1, 1, -5, 1, -5, 1),
        (2024, None, 2, 40.02, 4, 30.015 / 2, 2),
        (2024, 1, 1, 20.01, 3, 10.005, 1),
        (2024, 4, 1, 20.01, 1, 20.01, 1),
    ],
    "quarterly_sales": [("Q1", 15.01, 1501 / 35.02), ("Q2", 20.01, 2001 / 35.02)],
    "sales_kpis": [
        (None, None, 35.02, 6, 7.004, 11),
        (None, "Efectivo", 20.01, 1, 20.01, 1),
        (None, "QR", 15.01, 3, 15.01 / 3, 6),
        (None, "qr", 0, 1, 0, 4),
        ("A", None, 20.01, 3, 6.67, 9),
        ("A", "QR", 20.01, 2, 10.005, 5),
        ("A", "qr", 0, 1, 0, 4),
        ("B", None, -5, 1, -5, 1),
        ("B", "QR", -5, 1, -5, 1),
        ("a", None, 0, 1, None, 0),
    ],
    "store_breakdown": [
        ("A", 20.01, 3, 6.67, 9, 133.31),
        ("B", -5, 1, -5, 1, -33.31),
        ("a", 0, 0, None, 0, 0),
    ],
    "payment_breakdown": [
        ("Efectivo", 20.01, 1, 20.01),
        ("QR", 15.01, 3, 5),
        ("qr", 0, 1, 0),
    ],
    "weekday_breakdown": [
        (1, "Monday", 20.01, 2, 10.01),
        (2, "Tuesday", 20.01, 1, 20.01),
        (7, "Sunday", -5, 1, -5),
    ],
    "completeness_report": [
        ("erp_customers", 2, 2, 0, 0),
        ("erp_products", 4, 5, 0, 0),
        ("erp_sales", 6, 7, 2, 33.3),
        ("erp_sales_items", 9, 8, 0, 0),
    ],
    "filter_domains": [
        (name, value, position)
        for name, values in {
            "store": "A B a",
            "payment": "Efectivo QR qr",
            "year": "2023 2024",
            "month": "1 4",
            "first_date": "2023-01-01",
            "last_date": "2024-04-02",
        }.items()
        for position, value in enumerate(values.split(), 1)
    ],
    "reconcile_sale_totals": [
        (2, 2, 6, 0.72, 6.22, False, False, True, True),
        (4, 3, 0, 0, 0, True, False, False, True),
    ],
    "audit_references": [
        ("document_without_sale", 9, 1),
        ("line_without_sale", 8, 1),
        *(("sale_without_lines", sale_id, 1) for sale_id in (3, 5, 6)),
        ("unknown_customer", 7, 2),
        ("unknown_product", 99, 1),
    ],
    "stock_cover": [
        (10, None, 2, 3, TUESDAY.date(), 56 / 3, 4, "short"),
        (20, None, 50, 0, MONDAY_MORNING.date(), None, 25, "idle"),
        (30, None, 4, 0, None, None, None, "idle"),
        (40, None, None, 0, None, None, None, "unknown"),
    ],
    "flatten_recommendations": [
        (1, 1, 30, "Producto #30", NO_CATEGORY, 1),
        (1, 2, 20, "Old mate", NO_CATEGORY, 2),
        (1, 3, 10, "Tea", "Food", 2.00001),
        (4, 1, 20, "Older", NO_CATEGORY, 0),
        (4, 2, None, None, NO_CATEGORY, 0),
    ],
    "rerank_recommendations": [
        (1, 1, 2, 20, 2, 100, 100, 100),
        (1, 2, 3, 10, 2.00001, 12.35, 0, 66.67),
        (1, 3, 1, 30, 1, 0, 0, 33.33),
        (4, 1, 1, 20, 0, 0, 0, 100),
        (4, 2, 2, None, 0, 0, 0, 50),
    ],
    "per_sale_recommendation_stats": [(1, 3, 37.45, 100, 100 / 3), (4, 2, 0, 0, 0)],
    "score_histogram": [
        (n, (n - 1) * WIDTH, n * WIDTH, {1: 2, 10: 1, 20: 2}.get(n, 0))
        for n in range(1, 21)
    ],
    "most_recommended_products": [
        (1, 20, "Old mate", NO_CATEGORY, 2),
        (2, 10, "Tea", "Food", 1),
        (3, 30, "Producto #30", NO_CATEGORY, 1),
    ],
    "unserved_sales": [(5, 2, "no_neighbors"), (9, 0, "empty_basket")],
    "latest_recommendations": [
        (1, 9, None, TUESDAY, 0),
        (2, 1, None, MONDAY_EVENING, 3),
        (3, 5, None, MONDAY_EVENING, 0),
        (4, 4, None, TUESDAY, 2),
    ],
    "recommended_sale_context": [
        (1, 0, "Ana", "", "A", "QR", 11.3, 3),
        (4, 1, "Cliente #1", "N/A", "N/A", "Efectivo", 20.01, 1),
        (5, 7, "Cliente #7", "N/A", "B", "QR", -5, 1),
        (9, None, "N/A", "N/A", "N/A", "N/A", 0, 0),
    ],
    "recommended_basket_detail": [
        (1, 1, "lines", 10, "Tea", "Food", 1, 3, 3, 10),
        (1, 2, "lines", 10, "Tea", "Food", 2, 3, 5, 10),
        (1, 3, "lines", 20, "Mate", "Food", 1, 2, 2, 10),
        (4, 1, "lines", 30, "Producto #30", NO_CATEGORY, 1, 4, 4, 0),
        (4, 2, "lines", None, None, NO_CATEGORY, 1, 0, 0, 0),
        (4, 3, "lines", 10, "Tea", "Food", 3, 0, 0, 0),
        (5, 1, "basket", 10, "Tea", "Food", None, None, None, None),
        (5, 2, "basket", None, None, NO_CATEGORY, None, None, None, None),
    ],
    "recommendation_conversion": [
        (None, 1, 2, 0, 0),
        (None, 2, 1, 1, 1),
        (None, 3, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def corner_shop(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corner-shop"))
    write_sample_tables(spark, data_dir)
    return data_dir


def assert_metrics_equal(actual_df, expected):
    def cast_numbers_to_float(rows):
        return [
            [
                float(value) if isinstance(value, (int, Decimal)) else value
                for value in row
            ]
            for row in rows
        ]

    assert_same_rows(
        cast_numbers_to_float(actual_df.collect()), cast_numbers_to_float(expected)
    )


def make_sales_df(spark, *rows):
    columns = ("sale_datetime", "customer_id", "store_id", "total_amount")
    return make_df(
        spark,
        SALES.columns,
        [{"sale_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)],
    )


def make_model_df(spark, *rows):
    return spark.createDataFrame(
        rows, "product_id long, neighbor_id long, similarity double"
    ).coalesce(1)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, corner_shop, name):
    assert_metrics_equal(
        plans.get_query_catalog()[name](spark, corner_shop), EXPECTED[name]
    )


def test_cohorts_include_every_month_through_last_sale(spark):
    november = datetime(2023, 11, 30, 23)
    january = datetime(2024, 1, 1)
    sales_df = make_sales_df(
        spark,
        (november, 0, "A", Decimal(5)),
        (november, 0),
        (november, 1, "A", Decimal(2)),
        (january, 1, "A", Decimal(-3)),
        (january, 2),
        (TUESDAY, None),
        (None, 1),
    )
    assert_metrics_equal(
        merchandising.customer_cohorts(sales_df),
        [
            (date(2023, 11, 1), 0, 2, 2, 3, 1, 7, 7),
            (date(2023, 11, 1), 1, 2, 0, 0, 0, 0, 7),
            (date(2023, 11, 1), 2, 2, 1, 1, 0.5, -3, 4),
            (date(2024, 1, 1), 0, 1, 1, 1, 1, 0, 0),
        ],
    )


def test_centrality_propagates_in_proportion_to_edge_weight(spark):
    model_df = make_model_df(
        spark, (1, 2, 0.75), (1, 3, 0.25), (2, 3, 0.1), (3, 2, 0.9), (3, 4, 0.0)
    )
    expected = [
        (1, 0.05, 0),
        (2, 0.05 + 0.85 * 1.75 / 3, 2),
        (3, 0.05 + 0.85 * 1.25 / 3, 2),
    ]
    assert_metrics_equal(graph.centrality(model_df, iterations=1), expected)


def test_anomaly_requires_four_week_baseline_with_nonzero_variance(spark):
    """The "varied" store has revenue of 2 every other day (mean 1); "steady" has revenue of 2 every day."""
    days = [MONDAY_MORNING + timedelta(days=day) for day in range(29)]
    open_days = {"varied": days[:28:2], "steady": days[:28]}
    baseline = [
        (day, 0, store, Decimal(2)) for store in open_days for day in open_days[store]
    ]
    sales_df = make_sales_df(
        spark,
        *baseline,
        *((days[28], 0, store, Decimal(5)) for store in ("varied", "steady", "new"))
    )
    stddev = math.sqrt(28 / 27)
    anomalies_df = store_series.detect_anomalies(store_series.daily_revenue(sales_df))
    assert_metrics_equal(
        anomalies_df, [("varied", days[28].date(), 5, 1, stddev, 4 / stddev)]
    )
