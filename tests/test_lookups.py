"""Tests for key lookups: the rows returned and the number of rows scanned."""

from decimal import Decimal

import pytest

from tests.support import (
    make_df,
    make_sale_lines_df,
    count_scanned_rows,
    collect_tuples,
)
from tillworks.jobs.lookup import SaleLookup
from tillworks.schemas import CUSTOMERS, PRODUCTS, SALE_LINES, SALES
from tillworks.sources.key_folders import (
    MAX_RANGES,
    ROWS_PER_PAGE,
    RangePartitionedTable,
    KeyLayout,
)
from tillworks.sources.tables import Tables
from tillworks.sources.warehouse import EntityTable


def write_key_folders(ids_df, path, rows_per_partition):
    layout = KeyLayout.choose(ids_df, "id", ids_df.count(), rows_per_partition)
    layout.write(ids_df, ["id"], f"{path}/ids")
    return RangePartitionedTable(
        ids_df.sparkSession, f"{path}/ids", {"id": "bigint"}, "id", layout
    )


def count_rows_read(table, keys_df, **options):
    matched_df = table.around(keys_df, **options).join(keys_df, "id", "left_semi")
    assert sorted(matched_df.collect()) == sorted(keys_df.collect())
    return count_scanned_rows(matched_df)


def test_rows_scanned_for_scattered_ids_stay_stable_as_table_grows_tenfold(
    spark, tmp_path
):
    def measure_scan(size):
        table = write_key_folders(spark.range(size), tmp_path / str(size), 1_000_000)
        return count_rows_read(
            table,
            spark.range(5_000)
            .selectExpr(f"pmod(xxhash64(id), {size}) AS id")
            .distinct(),
        )

    small_scan_rows = measure_scan(1_200_000)
    large_scan_rows = measure_scan(12_000_000)
    assert (
        large_scan_rows <= 5_000 * ROWS_PER_PAGE
        and large_scan_rows < 1.1 * small_scan_rows
    )


def test_lookup_scans_dense_partitions_fully_and_prunes_the_rest(spark, tmp_path):
    table = write_key_folders(spark.range(-(2**17), 2**17), tmp_path, 2**14)
    rows_per_partition = 2**14
    dense_keys_df = spark.range(0, rows_per_partition, 50)
    sparse_keys_df = spark.range(-100_000, -20_000, 20_000)
    assert (
        count_rows_read(table, dense_keys_df.union(sparse_keys_df))
        <= rows_per_partition + 4 * ROWS_PER_PAGE
    )
    assert (
        rows_per_partition
        < count_rows_read(table, sparse_keys_df, max_cells=3)
        <= rows_per_partition + 3 * ROWS_PER_PAGE
    )
    assert table.around(
        spark.sql("SELECT explode(array(NULL, 1e12::long)) AS id")
    ).isEmpty()


def test_lookup_finds_ids_at_int64_bounds(spark, tmp_path):
    boundary_keys_df = spark.sql(
        f"SELECT explode(array({-(2**63)}L, -1L, 0L, {2**63 - 2}L, {2**63 - 1}L)) AS id"
    )
    table = write_key_folders(
        boundary_keys_df.union(spark.range(50_000).selectExpr("xxhash64(id)")),
        tmp_path,
        10_000,
    )
    assert count_rows_read(table, boundary_keys_df) <= 5 * ROWS_PER_PAGE


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_finds_clustered_and_isolated_ids_once_with_bounded_filter_count(
    spark, tmp_path
):
    table = write_key_folders(spark.range(2**20), tmp_path, 2**18)
    keys_df = spark.range(0, 2**20, 2_048).selectExpr(
        "explode(array(id, id + 1, id + 2, id + 1024)) AS id"
    )
    assert (
        optimized_plan(table.around(keys_df)).count("Relation [")
        <= MAX_RANGES // 32 + 1
    )
    assert count_rows_read(table, keys_df) < 2**20


def test_lookup_filters_do_not_propagate_across_joins(spark, tmp_path):
    table = write_key_folders(spark.range(2**16), tmp_path, 2**16)
    joined_df = table.around(spark.range(54_321, 54_325)).join(spark.range(2**16), "id")
    assert optimized_plan(joined_df).count(">= 54321") == 1
    assert joined_df.count() == 4


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Sale 0 has a header and three lines, sale 1 only a header, and sale 2 only a line. The email is synthetic."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    headers = [
        {"sale_id": 0, "customer_id": 4, "total_amount": Decimal("9.50")},
        {"sale_id": 1, "customer_id": 5},
    ]
    for entity, df in {
        SALES: make_df(spark, SALES.columns, headers),
        SALE_LINES: make_sale_lines_df(spark, {0: [7, None, 7], 2: [8]}),
        PRODUCTS: make_df(spark, PRODUCTS.columns, [{"product_id": 7, "name": " Tea"}]),
        CUSTOMERS: make_df(
            spark, CUSTOMERS.columns, [{"customer_id": 4, "email": "ana@shop.example"}]
        ),
    }.items():
        EntityTable(spark, warehouse_dir, entity).seed(df)
    return warehouse_dir


def test_lookup_returns_one_row_per_requested_sale(spark, warehouse):
    lookup = SaleLookup(Tables(spark, warehouse))
    columns = (
        "sale_id",
        "requests",
        "has_header",
        "email",
        "product_ids",
        "product_names",
    )
    assert collect_tuples(lookup.records([3, 0, None, 2, 0, 1]), *columns) == [
        (0, 2, True, "ana@shop.example", [7, None, 7], [" Tea", None, " Tea"]),
        (1, 1, True, None, [], []),
        (2, 1, False, None, [8], [None]),
        (3, 1, False, None, [], []),
    ]
    assert collect_tuples(lookup.records(0), "total_amount", "line_numbers") == [
        (Decimal("9.50"), [1, 2, 3])
    ]
