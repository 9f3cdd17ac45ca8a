"""Run vectorised batch functions inside Spark tasks, on slices of bounded size.

A batch function receives one Arrow array per input column, with invalid UTF-8 replaced by U+FFFD. Spark
broadcasts the function together with any model in its closure, so every such model in this package has a
fixed or validated size.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.scratch import materialize, short_lived_scratch

BatchFunction = Callable[..., Sequence]
PartitionFunction = Callable[[Iterator[list[pa.Array]]], Iterator[Sequence]]

# Batch functions allocate tens of bytes per byte of text. At this size, their arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Functions that count or look up distinct values are more efficient on larger slices.
WIDE_SLICE_BYTES = 1 << 22
WIDE_SLICE_SETTING = "spark.tillworks.wideSliceBytes"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(name: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def annotate(
    rows: DataFrame,
    inputs: Sequence[Column],
    step: BatchFunction,
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `fields` that `step` computes for each row, overwriting existing columns of the same name.

    Only `inputs` are sent to Python. All other columns stay in the JVM, and nothing is shuffled.
    """
    schema = _arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slices(batch.flatten(), slice_bytes):
                yield _as_batch(step(*columns), schema).to_struct_array()
        _release_memory()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each downstream filter on its fields.
    result_struct = F.arrow_udf(run, fields).asNondeterministic()(F.struct(*inputs))
    temp_column = f"computed_{uuid.uuid4().hex}"
    output_columns = {name: F.col(temp_column)[name] for name in schema.names}
    return (
        with_small_batches(rows)
        .withColumn(temp_column, result_struct)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def scan(
    rows: DataFrame, step: BatchFunction, fields: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `step` to each slice of `rows`. It returns the output columns, which may have any number of rows."""
    return map_partitions(rows, partial(starmap, step), fields, slice_bytes)


def map_partitions(
    rows: DataFrame,
    partition_fn: PartitionFunction,
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `scan`, but for functions that keep bounded state across the slices of a partition."""
    schema = _arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(slice_batches(batches, slice_bytes)):
            yield _as_batch(columns, schema)
        _release_memory()

    return with_small_batches(rows).mapInArrow(run, fields)


def map_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    step: Callable[[pa.Table], Sequence],
    fields: str,
) -> DataFrame:
    """Apply `step`, which returns the output columns, to each group. The caller must bound the group size."""
    schema = _arrow_schema(fields)

    def run(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([_as_batch(step(group), schema)])
        _release_memory()
        return result

    return rows.groupBy(*group_keys).applyInArrow(run, fields)


def wide_scan(rows: DataFrame, step: BatchFunction, fields: str) -> DataFrame:
    return scan(rows, step, fields, wide_slice_bytes(rows.sparkSession))


def wide_slice_bytes(spark: SparkSession) -> int:
    """Return the slice size in bytes for counting functions. A worker needs about 60 times this in memory."""
    return int(spark.conf.get(WIDE_SLICE_SETTING, str(WIDE_SLICE_BYTES)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in slices of whole rows. A slice exceeds `slice_bytes` by at most its last row."""
    for batch in batches:
        yield from _slices(batch.columns, slice_bytes)


def with_small_batches(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size to fit in one wide slice, unless a limit is already configured.

    Batches of this size reuse buffers, and Spark reads the next batch while Python processes the current one.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, wide_slice_bytes(rows.sparkSession) * 7 // 8)
    return rows


def checkpointed(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables written in this block. Yields a `checkpointed` whose results outlive the block."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        yield partial(outer_context.run, checkpointed)


def with_row_struct(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `row` struct, so operators can't overwrite the original values."""
    return rows.select(*columns, F.struct("*").alias("row"))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and must not hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def _as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _slices(columns: list[pa.Array], slice_bytes: int) -> Iterator[list[pa.Array]]:
    row_sizes = sum(map(_row_bytes, columns))
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(row_sizes)]):
        yield [_ensure_well_formed(column[start:end]) for column in columns]


def _ensure_well_formed(column: pa.Array) -> pa.Array:
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        repaired = [
            raw and raw.decode(errors="replace")
            for raw in column.cast(pa.binary()).to_pylist()
        ]
        return pa.array(repaired, column.type)
    return column


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 + 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)
