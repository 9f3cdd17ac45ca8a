import csv
import io
import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df, collect_tuples
from tillworks import schemas
from tillworks.functions import parsing
from tillworks.operators import csv_records
from tillworks.plans import ingestion, orders

# The malformed cells and files in this module are synthetic test data.
CONVERSIONS = {
    "int": {
        "12.9": 12,
        "-12.9": -12,
        ".5": 0,
        "+7.": 7,
        "1.5e2": 150,
        "2.99999999999999999999999": 2,
        "2147483648": None,
        "1e-999999999": 0,
        "12d": None,
        "٣": None,
        "1\n": None,
    },
    schemas.MONEY: {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "1234567890123456.785": Decimal("1234567890123456.79"),
        "1e16": None,
        "1e999999999": None,
        "0e50": Decimal(0),
        "3,50": None,
        "": None,
    },
    "double": {"1e-3": 0.001, "1e999": None, "NaN": None, "Infinity": None, "1f": None},
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-2-9": None,
    },
    "timestamp_ntz": {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 24:00:00": None,
        "2024-03-10T02:30:00": None,
        "2024-03-10": None,
    },
}


@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_converts_only_well_formed_in_range_values(spark, sql_type):
    cells_df = spark.createDataFrame(
        [(text,) for text in CONVERSIONS[sql_type]], "text string"
    )
    converted_df = cells_df.selectExpr("text", parsing.convert("text", sql_type))
    assert dict(converted_df.collect()) == CONVERSIONS[sql_type]


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["a", "", " \t", "\xa0é b\u3000", "ñ", "a\u2003", "\u200bx", "\x7f ", "~"]
    cells_df = spark.createDataFrame([(text,) for text in texts], "text string")
    trimmed = dict(
        cells_df.selectExpr("text", parsing.trim_whitespace("text")).collect()
    )
    assert trimmed == {text: text.strip() for text in texts}


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def expected_order_cells(file_id, content):
    try:
        charset, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        charset, text = "ISO-8859-1", content.decode("latin-1")
    for record in parse_csv_records(text)[1:]:
        raw_row_id, *cells = (record + [""] * 21)[:21]
        row_id = (
            int(raw_row_id) if re.fullmatch(r"-?[0-9]+", raw_row_id.strip()) else None
        )
        yield file_id, charset, row_id, *(cell or None for cell in cells)


def test_landed_order_files_match_the_csv_module(spark, small_tables):
    files = pq.read_table(f"{small_tables}/extract_files.parquet").to_pylist()
    expected = [row for file in files for row in expected_order_cells(**file)]
    assert_same_rows(orders.read_extract_files(spark, small_tables).collect(), expected)


def test_parses_order_file_edge_cases(spark):
    long_cell = 'é "" ,\r\n' * 50_000
    contents = [
        b"",
        b"Row ID,Order ID",
        b"\xef\xbb\xbfh\r\n\r\n1,a\\,b\r\n",
        b'h\n2,12" wide,x\n,\n \n""\n3,"open',
        b"h\n" + b"4,plain\n" * 2_000 + b"5,caf\xe9",
        f'h\n6,"{long_cell}",last\n'.encode(),
    ]
    csv.field_size_limit(10**7)
    files_df = spark.createDataFrame(
        list(enumerate(contents)), schemas.to_ddl(schemas.EXTRACT_FILES_SCHEMA)
    )
    expected = [
        row for file in enumerate(contents) for row in expected_order_cells(*file)
    ]
    assert_same_rows(csv_records.parse_order_line_cells(files_df).collect(), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a é,"\r\n\\', max_size=6), min_size=1, max_size=23),
        min_size=20,
    )
)
def test_arbitrary_cells_round_trip_in_utf8_and_latin1(spark, records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(
        [["héader"], *([i, *cells] for i, cells in enumerate(records))]
    )
    contents = [
        (0, buffer.getvalue().encode("utf-8")),
        (1, buffer.getvalue().encode("latin-1")),
    ]
    files_df = spark.createDataFrame(
        contents, schemas.to_ddl(schemas.EXTRACT_FILES_SCHEMA)
    )
    expected = [
        (i, *(cell or None for cell in (cells + [""] * 20)[:20]))
        for i, cells in enumerate(records)
    ]
    actual_df = csv_records.parse_order_line_cells(files_df).drop("file_id", "charset")
    assert_same_rows(actual_df.collect(), expected * 2)


def lenient_cast(cell, sql_type):
    if not cell:
        return None
    if not parsing.is_numeric(sql_type):
        return cell.strip()
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip())
    number = Decimal(cell.strip() if is_number else 0)
    if sql_type == schemas.MONEY:
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return float(number) if sql_type == "double" else int(number)


def expected_entity_records(data_dir):
    for file in pq.read_table(f"{data_dir}/entity_files.parquet").to_pylist():
        header, *records = parse_csv_records(file.pop("content"))
        for cells in (dict(zip(header, record)) for record in records):
            columns = csv_records.ALL_ENTITY_COLUMNS.items()
            yield file | {
                name: lenient_cast(cells.get(name), sql_type)
                for name, sql_type in columns
            }


def test_landed_entity_files_match_the_csv_module(spark, small_tables):
    expected = [record.values() for record in expected_entity_records(small_tables)]
    assert_same_rows(
        ingestion.coerce_entity_files(spark, small_tables).collect(), expected
    )


def test_entity_cells_map_to_columns_by_header_name(spark):
    content = (
        'stock,"name",colour,product_id\n12.9,  ,red,1\n\n ,"",,tbd\n99999999999\n'
    )
    files = [
        {"file_id": 1, "entity": "products", "content": content},
        {"file_id": 2, "entity": "suppliers", "content": content},
        {"file_id": 3, "entity": "sales", "content": ""},
    ]
    records_df = csv_records.parse_entity_records(
        make_df(spark, schemas.ENTITY_FILES_SCHEMA, files)
    )
    assert collect_tuples(records_df, "product_id", "name", "stock", "unit_price") == [
        (None, None, 0, None),
        (0, None, 0, None),
        (1, "", 12, None),
    ]


def test_published_messages_round_trip_to_typed_records(spark, small_tables):
    entities = {entity.name: entity for entity in schemas.ENTITIES}
    amount_columns = {
        "products": "unit_price",
        "sales": "total_amount",
        "sales_items": "net_amount",
    }
    expected = []
    for record in expected_entity_records(small_tables):
        entity = entities[record["entity"]]
        values, key = {name: record[name] for name in entity.columns}, record[
            entity.keys[0]
        ]
        expected.append(
            (
                entity.topic,
                None if key is None else str(key),
                json.dumps(values, default=float),
                list(values.values()).count(None),
                record.get(amount_columns.get(entity.name)),
            )
        )
    published = [
        (topic, key, json.dumps(json.loads(value)), *metrics)
        for topic, key, value, *metrics in ingestion.publish_entity_files(
            spark, small_tables
        ).collect()
    ]
    assert_same_rows(published, expected)
