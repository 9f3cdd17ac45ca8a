"""Regex-based CSV parsing for files stored in a landing table, with lenient type coercion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing
from tillworks.operators.relational import compute_once
from tillworks.schemas import ENTITIES, ORDER_EXTRACT_SCHEMA, Columns, Entity

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

ALL_ENTITY_COLUMNS = {
    **{key: entity.columns[key] for entity in ENTITIES for key in entity.keys},
    **{
        name: sql_type
        for entity in ENTITIES
        for name, sql_type in entity.columns.items()
    },
}

# A quote opens a quoted cell only at the start of the cell. The quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of cell length.
_QUOTED = r'(?:"(?:[^"]++|"")*+"?)?+'
_CELL = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_CELL_AFTER_COMMA = rf",({_QUOTED}[^,]*+)"
_BYTE_ORDER_MARK = "\ufeff"
_UNFINISHED_RECORD = rf'\A(?:{_CELL},)*+"(?:[^"]++|"")*+\z'


def parse_order_line_cells(files: DataFrame) -> DataFrame:
    """Parse order export files into one row of raw cells per data record, detecting each file's charset.

    Cells map to the export's columns by position. Missing cells are null and extra cells are dropped.
    """
    decoded = files.repartition("file_id").selectExpr(
        "file_id",
        f"if(is_valid_utf8(string(content)), '{UTF_8}', '{LATIN_1}') AS charset",
        f"if(charset = '{UTF_8}', string(content), decode(content, '{LATIN_1}')) AS text",
    )
    cells = compute_once(
        _data_records(_with_records(decoded, "text")), _cells("record"), "cells"
    ).selectExpr(
        "file_id",
        "charset",
        *(
            f"{_unquote_cell(f'get(cells, {index})')} AS {name}"
            for index, name in enumerate(ORDER_EXTRACT_SCHEMA)
        ),
    )
    return with_row_id(cells)


def with_row_id(cells: DataFrame) -> DataFrame:
    """Cast the `row_id` of raw order cells to an integer, or null if it is not a valid integer."""
    return cells.withColumn(
        "row_id", F.expr(parsing.to_id(parsing.trim_whitespace("row_id")))
    )


def parse_entity_records(files: DataFrame, entity: Entity | None = None) -> DataFrame:
    """Parse one entity's files into typed records, or all four entities' files into a combined schema.

    Cells map to columns by header name, so column order may differ between files.
    """
    entity_names = [e.name for e in ENTITIES] if entity is None else [entity.name]
    columns = ALL_ENTITY_COLUMNS if entity is None else entity.columns
    entity_files = files.filter(F.col("entity").isin(entity_names)).repartition(
        "file_id"
    )
    with_header = compute_once(
        _with_records(entity_files, "content"), cell_values("get(records, 0)"), "header"
    )
    cells = map_cells_by_header(
        _data_records(with_header),
        {name: name for name in columns},
        "file_id",
        "entity",
    )
    return coerce(cells, columns)


def map_cells_by_header(
    records: DataFrame, headers: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Split each `record` into raw cells, where `headers` maps an output column to its name in `header`.

    Columns missing from the header are null and unknown names are ignored. For duplicate names, the last is used.
    """
    positions = (
        f"size(header) - nullif(int(array_position(reverse(header), '{name}')), 0)"
        for name in headers.values()
    )
    selected = (
        f"array({', '.join(f'get(cells, {position})' for position in positions)})"
    )
    cells = compute_once(
        compute_once(records, _cells("record"), "cells"), selected, "picked"
    )
    return cells.selectExpr(
        *passthrough_cols,
        *(
            f"{_unquote_cell(f'picked[{i}]')} AS {name}"
            for i, name in enumerate(headers)
        ),
    )


def cell_values(record: str) -> str:
    """Return a SQL expression that splits a record into unquoted cells."""
    return f"transform({_cells(record)}, cell -> {_unquote_cell('cell')})"


def has_unclosed_quote(line: str) -> str:
    """Return a SQL predicate for whether the record starting on this line continues on the next."""
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_UNFINISHED_RECORD}')"""


def coerce(cells: DataFrame, columns: Columns) -> DataFrame:
    """Cast raw cells to their column types without rejecting any rows.

    Empty cells are null. Other cells are trimmed, unparseable numbers become 0, and dates and
    times remain strings.
    """
    passthrough_cols = [name for name in cells.columns if name not in columns]
    trimmed = cells.selectExpr(
        *passthrough_cols,
        *(f"{parsing.trim_whitespace(name)} AS {name}" for name in columns),
    )
    return trimmed.selectExpr(
        *passthrough_cols, *(_lenient_cast(*column) for column in columns.items())
    )


def _lenient_cast(name: str, sql_type: str) -> str:
    if not parsing.is_numeric(sql_type):
        return name
    number = f"coalesce({parsing.convert(name, sql_type)}, cast(0 AS {sql_type}))"
    return f"if({name} IS NULL, NULL, {number}) AS {name}"


def _with_records(files: DataFrame, text_col: str) -> DataFrame:
    # Strip the trailing line terminator so it never ends up in a cell, even one with an unclosed quote.
    content = rf"regexp_replace(trim(LEADING '{_BYTE_ORDER_MARK}' FROM {text_col}), r'(\r\n?|\n)\z', '')"
    matches = f"regexp_extract_all({content}, r'{_RECORD}')"
    return compute_once(files, f"array_remove({matches}, '')", "records")


def _data_records(files: DataFrame) -> DataFrame:
    records = files.selectExpr("*", "posexplode(records) AS (record_number, record)")
    # A file must be split into records by a single task. Repartition so large files are parsed in parallel.
    return records.filter("record_number > 0").repartition("file_id", "record_number")


def _cells(record: str) -> str:
    with_quotes = f"regexp_extract_all(concat(',', {record}), r'{_CELL_AFTER_COMMA}')"
    return f"""if(contains({record}, '"'), {with_quotes}, split({record}, ','))"""


def _unquote_cell(cell: str) -> str:
    unquoted = f"""regexp_replace(substring({cell}, 2), '"("?)', '$1')"""
    return f"""CASE WHEN {cell} IN ('', '""') THEN NULL
                    WHEN startswith({cell}, '"') THEN {unquoted}
                    ELSE {cell} END"""
