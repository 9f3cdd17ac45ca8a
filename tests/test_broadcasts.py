"""Tests that DataFrames which grow with a batch or table are not broadcast, however small their files are."""

from unittest.mock import Mock

from tests.support import make_df, collect_tuples
from tests.test_maintained import process_changes
from tillworks.operators import arrivals
from tillworks.operators.upsert import summed
from tillworks.schemas import PRODUCTS, SALE_LINES, SALES
from tillworks.scratch import materialize
from tillworks.sources import keyed_table
from tillworks.sources.tables import FixedTable
from tillworks.streaming.arrivals import BasketTracker, RepairingRecommender


def count_broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def make_single_neighbor_model(spark):
    """Build a one-row model, materialized so that Spark can't constant-fold the ID into the join condition."""
    return materialize(
        spark.sql("SELECT 7L AS product_id, 8L AS neighbor_id, 0.5D AS similarity"),
        "model",
    )


def test_repair_report_does_not_broadcast_documents(spark, tmp_path):
    model_store = Mock(
        **{"load.return_value.neighbors": make_single_neighbor_model(spark)}
    )
    products_table = FixedTable(
        PRODUCTS, make_df(spark, PRODUCTS.columns, [{"product_id": 8}])
    )
    job = RepairingRecommender(
        spark, str(tmp_path), model_store, products_table, Mock()
    )
    process_changes(
        spark,
        job,
        (SALES, {"sale_id": 1}),
        (SALE_LINES, {"sale_id": 1, "line_n": 1, "product_id": 7}),
    )
    assert count_broadcasts(job.report()) == 0
    assert collect_tuples(job.report(), "basket_products", "recommended_products") == [
        ([7], [8])
    ]


def test_basket_tracker_does_not_broadcast_headers_or_lines(
    spark, tmp_path, monkeypatch
):
    job = BasketTracker(spark, str(tmp_path))
    basket_progress = arrivals.basket_progress
    monkeypatch.setattr(
        arrivals, "basket_progress", progress_spy := Mock(wraps=basket_progress)
    )
    process_changes(
        spark,
        job,
        (SALES, {"sale_id": 1, "items_count": 2}),
        (SALE_LINES, {"sale_id": 1, "line_n": 1}),
    )
    assert count_broadcasts(basket_progress(*progress_spy.call_args.args)) == 0
    assert collect_tuples(
        job.current(), "expected_lines", "received_lines", "completed_at"
    ) == [(2, 1, None)]


def test_changed_keys_are_broadcast_only_for_small_upserts(spark, tmp_path):
    def make_pairs_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "id div 500 AS a", "id % 500 AS b", "1L AS baskets"
        )

    table = keyed_table.KeyedTable(
        spark, str(tmp_path), dict(make_pairs_df(0).dtypes), ["a", "b"], summed
    )
    table.seed(make_pairs_df(10))
    table.upsert(make_pairs_df(5))
    assert count_broadcasts(table.read()) == 2
    table.upsert(make_pairs_df(300_000))
    assert count_broadcasts(table.read()) == 0
    assert table.read().selectExpr("count(*)", "sum(baskets)").first() == (
        300_000,
        300_015,
    )
