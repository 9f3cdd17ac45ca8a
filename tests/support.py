"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb

from tillworks.schemas import MESSAGE_SCHEMA, SALE_LINES, to_ddl

START = datetime(2025, 1, 1, 9, tzinfo=timezone.utc)


def make_df(spark, schema, records):
    """Build a DataFrame with the given schema from dicts, filling missing fields with null."""
    rows = [tuple(record.get(name) for name in schema) for record in records]
    return spark.createDataFrame(rows, to_ddl(schema)).coalesce(2)


def make_sale_lines_df(spark, baskets):
    """Build a sale lines DataFrame from a mapping of sale ID to product IDs."""
    records = [
        {"sale_id": sale_id, "line_n": line_n, "product_id": product_id}
        for sale_id, product_ids in baskets.items()
        for line_n, product_id in enumerate(product_ids, 1)
    ]
    return make_df(spark, SALE_LINES.columns, records)


def message(topic, value, offset, partition=0, seconds=None):
    """Build a message, serializing a dict value as JSON. By default, timestamps advance one second per offset."""
    return {
        "topic": topic,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": START + timedelta(seconds=offset if seconds is None else seconds),
    }


def make_messages_df(spark, topic, values):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [message(topic, value, offset) for offset, value in enumerate(values)],
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert_same_rows(_arrow_rows(actual), _arrow_rows(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def count_scanned_rows(executed_df):
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scanned_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scanned_rows(node.plan())
        return sum(
            sum_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scanned_rows(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def get_shuffle_bytes(executed_df):
    """Return the total uncompressed shuffle size of an already collected DataFrame."""

    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_bytes(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _field_signature(field):
    type_parts = str(field.type).partition(", tz=")
    return field.name, "list" if type_parts[0].startswith("list") else type_parts[:2]


def _arrow_rows(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _row_sort_key(row):
    """Return a nulls-first sort key, rounding floats so that floating-point error doesn't affect the order."""
    rounded = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
