"""Tests that incrementally maintained results match a full recomputation."""

import random
from decimal import Decimal
from itertools import count

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    message,
    collect_tuples,
)
from tests.test_streaming import run_with_injected_faults
from tillworks.operators import quality, reports, statistics
from tillworks.operators.filters import SaleFilter, with_sale_calendar
from tillworks.plans import sales_sql, streams_sql
from tillworks.schemas import MESSAGE_SCHEMA, PRODUCTS, SALE_LINES, SALES
from tillworks.sources.keyed_table import KeyedTable
from tillworks.streaming.live_views import LiveSalesViews
from tillworks.streaming.profile import SalesProfile

OFFSETS = count()


def process_changes(spark, job, *changes):
    """Process the given (entity, fields) changes as one micro-batch."""
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [message(entity.topic, fields, next(OFFSETS)) for entity, fields in changes],
    )
    job.process(job.prepare(messages_df.coalesce(1)), f"batch-{next(OFFSETS)}")


def fail_if_called(monkeypatch, target, method):
    monkeypatch.setattr(target, method, lambda *_: pytest.fail(f"{method} was called"))


def test_sales_profile_recovers_from_injected_faults(spark, awkward_tables, tmp_path):
    job = run_with_injected_faults(
        spark,
        awkward_tables,
        tmp_path,
        lambda: SalesProfile(spark, f"{tmp_path}/tables", f"{tmp_path}/report"),
    )
    assert_matches_sql(
        job.reports["profile"].read(),
        awkward_tables,
        streams_sql.MAINTAIN_SALES_PROFILE,
    )
    views_sql = streams_sql.after_ingestion_sql(sales_sql.sales_views_sql("erp_sales"))
    assert_matches_sql(job.reports["views"].read(), awkward_tables, views_sql)


def test_all_sales_views_retract_outlier_without_precision_loss_or_full_scan(
    spark, tmp_path, monkeypatch
):
    job = LiveSalesViews(spark, str(tmp_path), SaleFilter(store="A"), latest=None)
    fail_if_called(monkeypatch, KeyedTable, "read")
    totals = {1: "1", 2: "2", 3: "3", 4: "4", 5: "9999999999999999.99", 6: "-80"}
    initial_sales = [
        {"sale_id": sale_id, "store_id": "A", "total_amount": total}
        for sale_id, total in totals.items()
    ]
    process_changes(spark, job, *((SALES, fields) for fields in initial_sales))
    process_changes(
        spark,
        job,
        (SALES, {"sale_id": 5, "total_amount": 10}),
        (SALES, {"sale_id": 6, "store_id": "B"}),
    )

    final_sales = [
        fields | {"total_amount": Decimal(total)}
        for fields, total in zip(initial_sales, (1, 2, 3, 4, 10))
    ]
    sales_df = make_df(spark, SALES.columns, final_sales).coalesce(1)
    for name, expected_df in {
        "figures": reports.build_sales_views(sales_df),
        "statistics": statistics.compute_column_statistics(
            with_sale_calendar(sales_df), statistics.SALE_MEASURES, bounded=True
        ),
        "completeness": quality.completeness(sales_df),
    }.items():
        assert_same_rows(job.views[name].read().collect(), expected_df.collect())
    assert collect_tuples(
        job.views["listing"].read(), "list_position", "sale_id"
    ) == list(enumerate([5, 4, 3, 2, 1], 1))


def make_line_change(sale_id, line_n, product_id):
    return SALE_LINES, {"sale_id": sale_id, "line_n": line_n, "product_id": product_id}
