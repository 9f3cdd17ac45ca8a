"""Tests that CSV files parse identically from disk and from a table. The malformed files are synthetic."""

import random

import pytest

from tests.support import settings, collect_tuples
from tillworks import schemas
from tillworks.operators import csv_records
from tillworks.sources import csv_files

HEADER = ",".join(schemas.EXTRACT_HEADERS.values())
CSV_EDGE_CASES = {
    "mixed line ends": (
        "\r\n1,a\n2,b\n3,c\r\n4,d\r\n",
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
    ),
    "a lone carriage return": ("\n5,a\rb,x\n6,c\n", [(5, "a\rb"), (6, "c")]),
    "quoted line ends": (
        '\r\n7,"a\r\n\r\n""b""\nc"\r\n8,1" wide\r\n',
        [(7, 'a\r\n\r\n"b"\nc'), (8, '1" wide')],
    ),
    "a line of spaces": ("\n9,a\n  \n\n\r\n10,b", [(None, None), (9, "a"), (10, "b")]),
}


@pytest.mark.parametrize("split_bytes", ["128m", "97"], ids=["whole", "split"])
def test_directory_and_table_sources_return_same_rows(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    tokens = ["99", ",", ",", '"', '""', "\n", "\r\n", "\r", " ", "é"]
    fuzzed_bodies = [
        "\n" + "".join(rng.choices(tokens, k=rng.randrange(200))) for _ in range(40)
    ]
    texts = [
        HEADER + body
        for body in [*(body for body, _ in CSV_EDGE_CASES.values()), *fuzzed_bodies]
    ] + ["", f"\n\n{HEADER}"]
    files = [
        (i, text.encode(("utf-8", "utf-8-sig", "latin-1")[i % 3]))
        for i, text in enumerate(texts)
    ]
    for file_id, content in files:
        (tmp_path / f"{file_id}.csv").write_bytes(content)

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        directory_rows = collect_tuples(
            csv_files.read_order_lines(spark, str(tmp_path))
        )
    files_df = spark.createDataFrame(
        files, schemas.to_ddl(schemas.EXTRACT_FILES_SCHEMA)
    )
    assert directory_rows == collect_tuples(
        csv_records.parse_order_line_cells(files_df), *schemas.ORDER_EXTRACT_SCHEMA
    )
    assert {row for _, rows in CSV_EDGE_CASES.values() for row in rows} <= {
        row[:2] for row in directory_rows
    }


@pytest.mark.parametrize(
    "cell", ['"a ""b"", c"', '1" wide,"a\nb",2"'], ids=["plain", "with line breaks"]
)
def test_large_file_is_split_across_tasks(spark, tmp_path, cell):
    (tmp_path / "orders.csv").write_text("Row ID\n" + f"1,{cell}\n" * 2_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records = collect_tuples(
            csv_files.read_records(spark, [str(tmp_path)]), "record", "place.split"
        )
    assert [record for record, _ in records] == [f"1,{cell}"] * 2_000
    assert len(set(records)) > 5


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    contents = [
        "stock,unknown,product_id\n5.9,x,1\n",
        'name,product_id,name\nfirst,2,"la\nst"\n',
    ]
    (tmp_path / "products").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / f"products/{i}.csv").write_text(content)
    products_df = csv_files.read_entity(spark, str(tmp_path), schemas.PRODUCTS)
    assert collect_tuples(products_df, "product_id", "name", "stock") == [
        (1, None, 5),
        (2, "la\nst", None),
    ]
    files_df = spark.createDataFrame(
        [(0, "products", text) for text in contents],
        schemas.to_ddl(schemas.ENTITY_FILES_SCHEMA),
    )
    assert collect_tuples(
        csv_records.parse_entity_records(files_df, schemas.PRODUCTS),
        *products_df.columns,
    ) == collect_tuples(products_df)

    (tmp_path / "orders.csv").write_text("Quantity,Row ID,Sales\n3,1,9.5\n")
    lines_df = csv_files.read_order_lines(spark, str(tmp_path / "orders.csv"))
    assert collect_tuples(
        lines_df, "row_id", "sales_amount", "quantity", "order_code"
    ) == [(1, "9.5", "3", None)]
