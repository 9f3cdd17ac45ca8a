"""Read and write order exports and entity files as CSV on shared storage.

Files are read as text lines, so they can be split across any number of tasks, and parsed into fields by
`operators.csv_records`. The parsed rows therefore never depend on file size or split boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import MissingInputError
from tillworks.filesystem import Folder
from tillworks.operators import csv_records
from tillworks.operators.csv_records import LATIN_1, UTF_8
from tillworks.operators.relational import RANGE, join_to_aggregate, running_total
from tillworks.schemas import EXTRACT_HEADERS, Entity
from tillworks.scratch import materialize
from tillworks.sources.exports import Export, export_csv


def read_order_lines(
    spark: SparkSession, path: str, charset: str | None = None
) -> DataFrame:
    """Read raw order lines from CSV files, mapping columns by each file's own header.

    If `charset` is not given, a file is decoded as UTF-8 when entirely valid, and as ISO-8859-1 otherwise.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"There is no order export at {path}.")
    raw_df = csv_records.map_cells_by_header(
        read_records(spark, [path], charset), EXTRACT_HEADERS
    )
    return csv_records.with_row_id(raw_df)


def write_order_lines(lines_df: DataFrame, path: str) -> None:
    """Write raw order lines in the order export format."""
    export_csv(
        lines_df.selectExpr(*EXTRACT_HEADERS).toDF(*EXTRACT_HEADERS.values()), path
    )


def land_files(files_df: DataFrame, landing_dir: str) -> None:
    """Append each (`file_id`, `content`) row to `landing_dir` as a file in partition `file_id=<id>`."""
    # Strip the trailing line feed, since Spark adds one per row. The bytes are written as is, in any charset.
    content_expr = (
        "substring(content, 1, length(content) - int(endswith(content, X'0A')))"
    )
    files_df.selectExpr("file_id", f"string({content_expr})").write.partitionBy(
        "file_id"
    ).mode("append").text(landing_dir)


def read_entity(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Read `<base_dir>/<entity>.csv`, or else the `<entity>` directory, with lenient type coercion."""
    names = Folder(spark, base_dir).names()
    if f"{entity.name}.csv" in names:
        path = f"{base_dir}/{entity.name}.csv"
    else:
        path = f"{base_dir}/{entity.name}"
        if all(name.startswith(("_", ".")) for name in Folder(spark, path).names()):
            raise MissingInputError(f"There is no {entity.name} file in {base_dir}.")
    raw_df = csv_records.map_cells_by_header(
        read_records(spark, [path]), {name: name for name in entity.columns}
    )
    return csv_records.coerce(raw_df, entity.columns)


def write_entity(df: DataFrame, base_dir: str, entity: Entity) -> Export:
    return export_csv(df.selectExpr(*entity.columns), f"{base_dir}/{entity.name}")


def read_records(
    spark: SparkSession, paths: Sequence[str], charset: str | None = None
) -> DataFrame:
    """Read each data `record` as text, with its `file`, `header` fields and sortable position (`place`)."""
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS place",
        "binary(value) AS bytes",
        "is_valid_utf8(value) AS is_utf_8",
        f"{csv_records.has_unclosed_quote('value')} AS opens",
    )
    lines_df = materialize(lines_df, "lines")
    records_df = lines_df
    multiline_files_df = lines_df.filter("opens").select("file")
    if not multiline_files_df.isEmpty():
        multiline_files_df = materialize(multiline_files_df.distinct(), "files")
        merged_df = _merge_multiline_records(
            lines_df.join(multiline_files_df, "file", "left_semi")
        )
        records_df = (
            lines_df.join(multiline_files_df, "file", "left_anti")
            .select(*merged_df.columns)
            .union(merged_df)
        )
    records_df = records_df.filter("bytes NOT IN (X'', X'0D')")

    is_utf_8 = "bool_and(is_utf_8)" if charset is None else charset == UTF_8
    decoded_expr = (
        f"if(is_utf_8, make_valid_utf8(string(bytes)), decode(bytes, '{LATIN_1}'))"
    )
    text_expr = (
        f"left({decoded_expr}, length({decoded_expr}) - int(endswith(bytes, X'0D')))"
    )
    headers_df = (
        records_df.groupBy("file")
        .agg(
            F.expr(f"{is_utf_8} AS is_utf_8"),
            F.expr("min(struct(place, bytes)) AS first"),
        )
        .selectExpr("file", "is_utf_8", "first.place AS header_place", "first.bytes")
        .selectExpr(
            "* EXCEPT (bytes)", f"{csv_records.cell_values(text_expr)} AS header"
        )
    )
    return (
        records_df.drop("is_utf_8")
        .join(materialize(headers_df, "headers"), "file")
        .filter("place != header_place")
        .selectExpr("file", "place", "header", f"{text_expr} AS record")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines because a quoted field contains a line break.

    Two flags say whether a line ends inside quotes: `opens` if it starts outside them, and `stays` if it
    starts inside. These state transitions are composed over the lines of each split, then over the splits
    of each file, so no task needs more than its own split.
    """
    stays_quoted_expr = csv_records.has_unclosed_quote("""concat('"', string(bytes))""")
    lines_df = lines_df.selectExpr(
        "*", f"{stays_quoted_expr} AS stays", f"place.split AS {RANGE}"
    )
    transitions_df = _compose_quote_transitions(lines_df, f"file, {RANGE}", "place")
    splits_df = transitions_df.groupBy("file", RANGE).agg(
        *(F.max_by(flag, "place").alias(flag) for flag in ("opens", "stays"))
    )
    start_states_df = _compose_quote_transitions(splits_df, "file", RANGE).selectExpr(
        "file",
        RANGE,
        f"lag(opens, 1, false) OVER (PARTITION BY file ORDER BY {RANGE}) AS starts_inside",
    )
    flagged_df = join_to_aggregate(
        transitions_df, start_states_df, ["file", RANGE]
    ).selectExpr(
        "file",
        RANGE,
        "place",
        "bytes",
        "is_utf_8",
        "int(NOT if(starts_inside, stays, opens)) AS ends_record",
    )
    numbered_df = running_total(
        materialize(flagged_df, "lines"),
        "place",
        "ended",
        group=["file"],
        weight="ends_record",
    )
    sorted_lines_expr = (
        "cast(sort_array(collect_list(struct(place, bytes))).bytes AS array<string>)"
    )
    records_df = numbered_df.groupBy(
        "file", F.expr("ended - ends_record AS number")
    ).agg(
        F.min("place").alias("place"),
        F.expr(f"binary(array_join({sorted_lines_expr}, '\\n')) AS bytes"),
        F.bool_and("is_utf_8").alias("is_utf_8"),
    )
    return materialize(records_df.drop("number"), "records")


def _compose_quote_transitions(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Replace each row's `opens` and `stays` with the cumulative transition within its window partition.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The state is
    therefore determined by the last reset and the number of toggles since.
    """
    running_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        transitions_df.selectExpr(
            "*", f"count_if(opens AND NOT stays) {running_window} % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays, opens != flipped, NULL), true) {running_window} AS settled",
        )
        .selectExpr(
            "* EXCEPT (opens, stays, flipped, settled)",
            "coalesce(settled, false) != flipped AS opens",
            "coalesce(settled, true) != flipped AS stays",
        )
    )
