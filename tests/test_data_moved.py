"""Tests for the shuffles and intermediate writes that jobs perform."""

from unittest.mock import Mock

import numpy as np

from tests.support import collect_tuples
from tillworks.operators import running_statistics
from tillworks.sources.key_folders import KeyLayout
from tillworks.sources.warehouse import DocumentTable


def make_ring_model(spark, num_products, num_neighbors):
    """Build a model linking each product to the next `num_neighbors` in a ring, with incompressible similarities."""
    return spark.range(num_products * num_neighbors).selectExpr(
        f"id div {num_neighbors} AS product_id",
        f"(id div {num_neighbors} + id % {num_neighbors} + 1) % {num_products} AS neighbor_id",
        "pmod(xxhash64(id), 1000000000) / 1e9 AS similarity",
    )


def test_seeding_large_document_table_skips_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyLayout, "choose", Mock(side_effect=AssertionError))
    table = DocumentTable(spark, str(tmp_path))
    table.seed(spark.range(3).toDF("sale_id"), expected_rows=10**8)
    assert collect_tuples(table.read(), "sale_id") == [(0,), (1,), (2,)]


def test_full_cell_with_uniform_counts_yields_one_row_of_exact_power_sums(spark):
    counts_df = spark.range(4_096).selectExpr(
        "0L AS cell", "'north' AS store_id", "id AS place", f"{10**12}L AS count"
    )
    expected_sums = [
        10**12 * sum(offset**power for offset in range(4_096)) for power in range(5)
    ]
    assert collect_tuples(running_statistics.compute_cell_power_sums(counts_df)) == [
        (0, "north", *expected_sums)
    ]
