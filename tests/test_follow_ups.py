from datetime import datetime

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_sale_lines_df,
)
from tillworks.operators.follow_ups import next_purchases
from tillworks.plans import recommender_sql
from tillworks.schemas import SALES
from tillworks.sources.tables import Tables


def test_next_purchases_match_hand_computed_result(spark):
    # Customer 1's baskets are {7, 8} -> {7} -> {9} -> {7}, skipping an empty and an undated sale. The last two share a timestamp.
    baskets = {1: [7, 8, 7], 2: [7], 3: [None], 4: [8], 5: [9], 6: [7], 7: [7], 8: [8]}
    visits = {
        1: (1, 1),
        2: (1, 2),
        3: (1, 3),
        4: (1, None),
        5: (1, 5),
        6: (1, 5),
        7: (None, 1),
        8: (None, 2),
    }
    headers = [
        {
            "sale_id": sale_id,
            "customer_id": customer_id,
            "sale_datetime": day and datetime(2024, 1, day),
        }
        for sale_id, (customer_id, day) in visits.items()
    ]
    lines_df = make_sale_lines_df(spark, baskets)
    sales_df = make_df(spark, SALES.columns, headers)
    expected = [(7, 1, 7, 1, 2, 0.5, 0.75), (7, 2, 9, 1, 2, 0.5, 1.5)]
    assert_same_rows(
        next_purchases(lines_df, sales_df, min_count=2).collect(), expected
    )
    assert next_purchases(lines_df, sales_df.limit(0)).isEmpty()


def test_splitting_baskets_into_blocks_yields_same_pairs(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    actual_df = next_purchases(tables.lines, tables.sales, block_size=3)
    assert_matches_sql(
        actual_df, awkward_tables, recommender_sql.NEXT_PURCHASE_PRODUCTS
    )
