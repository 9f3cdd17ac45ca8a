"""Scalability tests for large, skewed data: column pruning, partial aggregation and hot key splitting."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import settings
from tillworks.operators import baskets, normalize, relational
from tillworks.plans import insights, recommender, sales


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows with sparse ids, a third of them with key 0."""
    return spark.range(60_000).selectExpr(
        "id * id AS row_id", "if(id % 3 = 0, 0, id % 997) AS key"
    )


def test_scans_prune_unused_columns(spark, tiny_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        products_plan = final_plan(sales.top_products(spark, tiny_tables))
        scores_plan = final_plan(insights.score_histogram(spark, tiny_tables))
    assert set(re.findall(r"ReadSchema: (\S+)", products_plan)) == {
        "struct<sale_id:bigint>",
        "struct<sale_id:bigint,product_id:bigint,quantity:double,unit_price:decimal(18,2)>",
    }
    assert "product_name" not in re.search(r"ReadSchema: (\S+)", scores_plan)[1]


def test_training_applies_partial_aggregation_and_top_k_before_shuffles(
    spark, tiny_tables
):
    plan = final_plan(recommender.similarity_without_decay(spark, tiny_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "partial_sum" in plan
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_hot_key_rows_are_numbered_in_small_range_buckets(skewed):
    bucketed_df = relational.with_range_buckets(skewed, "row_id")
    (max_bucket_size,) = (
        bucketed_df.groupBy("key", relational.RANGE).count().agg(F.max("count")).first()
    )
    assert max_bucket_size < 2_000
    numbered_df = relational.running_total(bucketed_df, "row_id", "n", group=["key"])
    expected = F.row_number().over(Window.partitionBy("key").orderBy("row_id"))
    assert (
        numbered_df.withColumn("expected", expected).filter("n = expected").count()
        == 60_000
    )


def test_line_numbers_match_row_number_for_large_and_small_orders(skewed):
    numbered_df = normalize.number_lines(
        skewed.toDF("row_id", "order_code"), long_order=1_000
    )
    expected = F.row_number().over(Window.partitionBy("order_code").orderBy("row_id"))
    assert (
        numbered_df.withColumn("expected", expected).filter("line_n = expected").count()
        == 60_000
    )


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        plan = final_plan(
            relational.join_to_aggregate(skewed, skewed.groupBy("key").count(), "key")
        )
    assert "skew=true" in plan


def test_giant_basket_is_split_into_bounded_blocks(skewed):
    blocks_df = baskets.build_basket_blocks(skewed.toDF("product_id", "sale_id"))
    max_block_size, total_items = blocks_df.selectExpr(
        "max(size(products))", "sum(size(products))"
    ).first()
    assert max_block_size < 1.25 * baskets.BLOCK_SIZE and total_items == 60_000
