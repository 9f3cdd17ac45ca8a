"""Tests for incrementally loading order files that land after the initial extract. All orders are synthetic."""

from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, make_df, collect_tuples
from tests.test_parsing import expected_order_cells
from tillworks import schemas
from tillworks.jobs.append import OrderStore
from tillworks.plans import orders, orders_sql
from tillworks.sources.csv_files import land_files
from tillworks.sources.tables import Tables

ORDER_COLUMNS = (
    "row_id",
    "order_code",
    "customer_code",
    "product_code",
    "sales_amount",
    "order_date",
    "quantity",
    "discount",
)
HEADER = "Product ID,Note,Order ID,Customer ID,Sales,Order Date,Quantity,Discount"


def test_surrogate_keys_are_stable_across_failure_and_rerun(spark, tmp_path):
    def land_order_files(files):
        contents = {
            file_id: "\n".join(
                [HEADER, *(f"{line},1/2/2024,1,0" for line in files[file_id])]
            )
            for file_id in files
        }
        rows = [(file_id, text.encode("latin-1")) for file_id, text in contents.items()]
        land_files(
            spark.createDataFrame(
                rows, schemas.to_ddl(schemas.EXTRACT_FILES_SCHEMA)
            ).coalesce(1),
            landing_dir,
        )

    def fail_upsert(*_):
        raise ConnectionError("stopped before the totals")

    landing_dir = f"{tmp_path}/landing"
    store = OrderStore(spark, f"{tmp_path}/ledger")
    initial_rows = [(5, "B", "c1", "p1", "100"), (2, "A", "c2", "p2", "50")]
    extract = [
        dict(zip(ORDER_COLUMNS, (*row, "1/1/2024", "1", "0"))) for row in initial_rows
    ]
    store.start_from(make_df(spark, schemas.ORDER_EXTRACT_SCHEMA, extract))
    land_order_files({10: ["p4,,C,c3,10"], 9: ['pé,"a\nb", B ,c9,100', "p1,,D,c1,n/a"]})
    store.sales.upsert = fail_upsert
    with pytest.raises(ConnectionError):
        store.append(landing_dir)

    store = OrderStore(spark, f"{tmp_path}/ledger")
    assert store.append(landing_dir) == {
        "products": 2,
        "customers": 2,
        "sales": 1,
        "sales_items": 2,
    }
    assert not any(store.append(landing_dir).values())
    assert collect_tuples(store.products.read(), "product_id", "product_code") == [
        (1, "p2"),
        (2, "p1"),
        (3, "pé"),
        (4, "p4"),
    ]
    assert collect_tuples(
        store.lines.read(), "sale_id", "line_n", "product_id", "file_id"
    ) == [
        (1, 1, 1, None),
        (2, 1, 2, None),
        (2, 2, 3, 9),
        (3, 1, 4, 10),
    ]
    assert collect_tuples(
        store.sales.read(), "order_code", "customer_id", "items_count", "total_amount"
    ) == [
        ("A", 1, 1, Decimal("55.94")),
        ("B", 2, 2, Decimal("223.74")),
        ("C", 4, 1, Decimal("11.19")),
    ]
    assert collect_tuples(store.rejects.read(), "file_id", "order_code", "reason") == [
        (9, "D", "bad_number")
    ]


def test_incremental_append_matches_full_normalization(spark, small_tables, tmp_path):
    tables = Tables(spark, small_tables)
    rows = [row[1:] for row in collect_tuples(tables.order_extract)]
    rows += [
        row[3:]
        for file in collect_tuples(tables.extract_files)
        for row in expected_order_cells(*file)
    ]
    full_extract_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        schemas.to_ddl(schemas.ORDER_EXTRACT_SCHEMA),
    )
    full_extract_df.write.parquet(f"{tmp_path}/order_extract.parquet")
    appended_df = orders.append_extract_files(spark, small_tables).drop(
        "file_id", "order_code", "product_code"
    )
    assert_matches_sql(appended_df, tmp_path, orders_sql.NORMALIZE_ORDERS)
