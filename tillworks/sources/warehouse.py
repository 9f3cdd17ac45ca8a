"""Keyed tables maintained by the streaming jobs: the four entities and the recommendation documents."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.filesystem import Folder
from tillworks.operators import upsert
from tillworks.schemas import DOCUMENT_SCHEMA, DOCUMENTS_TABLE, SALES, Entity
from tillworks.session import get_parallelism
from tillworks.sources.keyed_table import REVISION, KeyedTable

_SEQUENCE_MARKER = "ingest_seq_above_"
# Bit layout of a streamed sale's sequence number, from low to high: row index, range partition, batch revision.
_ROW_BITS = 26
_RANGE_BITS = 10


class EntityTable:
    """An entity table with field-level upserts."""

    def __init__(self, spark: SparkSession, base_path: str, entity: Entity) -> None:
        self.entity = entity
        self._spark = spark
        self._path = f"{base_path}/{entity.table}"
        versioned_schema = upsert.build_versioned_schema(entity, entity.attributes)
        columns = {**versioned_schema, **entity.bookkeeping, "seeded": "boolean"}
        self._table = KeyedTable(
            spark, self._path, columns, entity.keys, upsert.latest_fields
        )

    def exists(self) -> bool:
        return self._table.exists()

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from existing rows, unless it is already populated."""
        self._table.seed(df.withColumn("seeded", F.lit(True)))

    def upsert(self, changes: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert rows from `messages.decode_entity_changes` and return the stored change set."""
        if self.entity is SALES:
            changes = self._numbered(changes)
        return self._table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(*self.entity.stored_columns)

    def read_with_origin(self) -> DataFrame:
        """Read the table with an `is_new` flag for rows inserted by a message rather than seeded."""
        return self._table.read().selectExpr(
            *self.entity.stored_columns, "seeded IS NULL AS is_new"
        )

    def last_difference(self) -> DataFrame:
        return self._table.last_difference().selectExpr(*self.entity.columns, "sign")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose ID appears in `keys_df`. Sale lines are looked up by sale ID."""
        return self._table.lookup(keys_df).selectExpr(*self.entity.stored_columns)

    def compact(self) -> None:
        self._table.compact()

    def _numbered(self, changes: DataFrame) -> DataFrame:
        """Assign unique sequence numbers in broker order, higher than those of all earlier batches.

        A sale keeps its lowest number as `ingest_seq`, so updates never reorder it and no table lookup
        is needed to distinguish inserts from updates.
        """
        sort_cols = ("msg_time", "msg_partition", "msg_offset")
        num_partitions = min(get_parallelism(self._spark), 1 << _RANGE_BITS)
        base_seq = self._sequence_start + (
            self._table.next_revision() << _RANGE_BITS + _ROW_BITS
        )
        row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS row"
        seq_expr = (
            f"{base_seq}L + shiftleft(bigint(spark_partition_id()), {_ROW_BITS}) + row"
        )
        checked_expr = f"if(row < {1 << _ROW_BITS}, {seq_expr}, raise_error('The batch has too many sale messages.'))"
        return (
            changes.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .selectExpr("*", row_index_expr)
            .withColumn("ingest_seq", F.expr(checked_expr))
        )

    @cached_property
    def _sequence_start(self) -> int:
        """The offset that orders streamed sales after seeded ones, computed once and saved in a marker's filename."""
        table_dir = Folder(self._spark, self._path)
        for name in table_dir.names():
            if name.startswith(_SEQUENCE_MARKER):
                return int(name.removeprefix(_SEQUENCE_MARKER))
        (start,) = (
            self._table.read().selectExpr("coalesce(max(ingest_seq), 0) + 1").first()
        )
        table_dir.create(f"{_SEQUENCE_MARKER}{start}")
        return start


class DocumentTable:
    """Stores one recommendation document per sale.

    The document for the latest sale message takes precedence, regardless of processing order.
    Among documents for the same message, the last write wins.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        columns = {
            **DOCUMENT_SCHEMA,
            "message": upsert.VERSION_STAMP_TYPE,
            REVISION: "bigint",
        }
        merge = upsert.keep_last_by("message", REVISION)
        # Skip sorting: documents are never looked up by key, and a sort would reshuffle all their labels and metrics.
        path = f"{base_path}/{DOCUMENTS_TABLE}"
        self._table = KeyedTable(
            spark, path, columns, ["sale_id"], merge, max_unsorted_rows=None
        )

    def exists(self) -> bool:
        return self._table.exists()

    def seed(self, documents: DataFrame, expected_rows: int | None = None) -> None:
        self._table.seed(documents, expected_rows)

    def upsert(self, documents: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert documents, versioned by the `msg_offset` and `msg_partition` of their source messages."""
        versioned_docs = documents.selectExpr(
            *DOCUMENT_SCHEMA, f"{upsert.VERSION_STAMP_EXPR} AS message"
        )
        return self._table.upsert(versioned_docs, batch_id).selectExpr(*DOCUMENT_SCHEMA)

    def overrule(self, documents: DataFrame) -> DataFrame:
        """Upsert batch-scored documents, overwriting any existing documents for the same sales."""
        version_stamps = (
            self._table.read()
            .select("sale_id", "message")
            .filter("message IS NOT NULL")
        )
        return self._table.upsert(
            documents.join(version_stamps, "sale_id", "left")
        ).selectExpr(*DOCUMENT_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(*DOCUMENT_SCHEMA)

    def compact(self) -> None:
        self._table.compact()
