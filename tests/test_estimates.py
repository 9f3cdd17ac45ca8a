"""Tests that validate approximate and ML queries against exact results and held-out data."""

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_sale_lines_df,
    collect_tuples,
)
from tillworks.learning import confidence
from tillworks.operators import sketches, store_series
from tillworks.plans import streams, streams_sql
from tillworks.sources.tables import Tables


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_report(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/report").first()


def test_sampled_best_seller_similarity_is_within_tolerance(spark):
    basket_expr = "array(1L, if(id % 4 = 0, 2L, NULL), if(id % 12 = 0, 3L, NULL), if(id < 300, 4L, NULL))"
    lines_df = spark.range(300_000).selectExpr(
        "id AS sale_id", f"explode({basket_expr}) AS product_id"
    )
    actual = collect_tuples(
        sketches.estimate_similar_products(lines_df),
        "product_a",
        "product_b",
        "est_similarity",
    )
    expected = [(1, 2, 1 / 2), (1, 3, 12**-0.5), (2, 3, 3**-0.5)]
    assert actual == [
        (a, b, pytest.approx(value, abs=0.05)) for a, b, value in expected
    ]


def test_streaming_best_seller_counts_are_within_error_bounds(spark, folder):
    exact_counts = dict(
        connect_duckdb(folder).sql(streams_sql.DELIVERED_LINES_PER_PRODUCT).fetchall()
    )
    total = sum(exact_counts.values())
    actual = streams.approx_stream_best_sellers(spark, folder).collect()
    assert {row.product_id for row in actual} >= {
        p for p, n in exact_counts.items() if n >= 0.002 * total
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == total and exact_counts[product_id] >= 0.001 * total
        assert 0 <= exact_counts[product_id] - estimate <= 0.001 * total


def test_counters_stay_bounded_when_most_products_are_rare(spark):
    rng = random.Random(8)
    batches = [
        [*range(i * 100, i * 100 + 90), *rng.choices([-1, -2], k=i * 30)]
        for i in range(4)
    ]
    counters_df = spark.createDataFrame([], "product_id long, lines long")
    for batch in batches:
        counters_df = sketches.update_counters(
            counters_df, make_sale_lines_df(spark, {1: batch}), capacity=9
        )
    exact_counts = Counter(sum(batches, []))
    estimates = dict(counters_df.collect())
    assert estimates.pop(None) == exact_counts.total() and len(estimates) <= 9
    assert all(
        0 <= n - estimates.get(product_id, 0) <= exact_counts.total() / 10
        for product_id, n in exact_counts.items()
    )


def test_held_out_revenue_does_not_leak_into_forecasts(spark, folder):
    revenue_df = store_series.daily_revenue(Tables(spark, folder).sales)
    perturbed_df = revenue_df.withColumn(
        "revenue", F.expr("if(days_ago < 28, 12345, revenue)")
    )
    forecasts = (
        store_series.backtest(df).drop("actual_sales").collect()
        for df in (revenue_df, perturbed_df)
    )
    assert_same_rows(*forecasts)


def test_future_purchases_do_not_leak_into_offer_features(spark):
    key_ddl = "customer_id long, product_id long"
    offers_df = spark.createDataFrame(
        [(1, 1, datetime(2024, 3, 5))], f"{key_ddl}, sale_timestamp timestamp_ntz"
    )
    purchases = [
        (1, 1, datetime(2024, 1, 9)),
        (1, 2, datetime(2024, 2, 9)),
        (2, 2, datetime(2024, 2, 9)),
    ]
    purchases += [(1, 1, datetime(2024, 3, 6)), (1, 1, datetime(2024, 4, 1))]
    purchases_df = spark.createDataFrame(
        purchases, f"{key_ddl}, sale_datetime timestamp_ntz"
    )
    features_df = confidence.with_history_features(offers_df, purchases_df)
    assert collect_tuples(
        features_df, "customer_rate", "product_rate", "repeat_rate"
    ) == [(1.0, 0.5, 0.5)]


def test_single_class_training_yields_constant_probability(spark):
    offers_df = spark.createDataFrame([(False,)] * 8, "converted boolean")
    (probability,) = (
        offers_df.select(confidence.fit(offers_df).probability()).distinct().first()
    )
    assert probability == pytest.approx(0.1)


def test_quantiles_preserve_decimal_amounts_beyond_double_precision(spark):
    sales_df = spark.sql(
        "SELECT 'A' AS store_id, cast('99999999999999.99' AS decimal(18,2)) AS total_amount"
    )
    quantiles_df = sketches.estimate_order_value_quantiles(sales_df, [50]).selectExpr(
        "store_id", "string(order_value)"
    )
    assert collect_tuples(quantiles_df) == [
        (None, "99999999999999.99"),
        ("A", "99999999999999.99"),
    ]
