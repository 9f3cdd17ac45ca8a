"""Tests that steps holding sale lines in memory scale their task count with the input without changing results."""

import math
import re

import pytest

from tests.support import assert_matches_sql
from tillworks.operators import relational
from tillworks.plans import sales, sales_sql
from tillworks.sources.tables import Tables


@pytest.fixture
def tasks(spark, awkward_tables, monkeypatch):
    """Lower `TASK_ROWS` so the sale lines need more tasks than cores, and return the expected task count."""
    line_count = Tables(spark, awkward_tables).lines.count()
    rows_per_task = max(line_count // (spark.sparkContext.defaultParallelism + 2), 1)
    monkeypatch.setattr(relational, "TASK_ROWS", rows_per_task)
    return math.ceil(line_count / rows_per_task)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_total_allocation_bounds_partition_size(spark, awkward_tables, tasks):
    allocations_df = sales.allocate_sale_totals(spark, awkward_tables)
    assert re.search(
        rf"hashpartitioning\(sale_id#\d+L, {tasks}\)", get_executed_plan(allocations_df)
    )
    assert_matches_sql(allocations_df, awkward_tables, sales_sql.ALLOCATE_SALE_TOTALS)


@pytest.mark.parametrize(
    "name", ["category_analysis", "segment_category_sales", "top_products"]
)
def test_order_counting_bounds_partition_size(spark, awkward_tables, tasks, name):
    mart_df = getattr(sales, name)(spark, awkward_tables)
    assert re.search(rf"Exchange .*share#.*, {tasks}\)", get_executed_plan(mart_df))
    assert_matches_sql(mart_df, awkward_tables, getattr(sales_sql, name.upper()))
