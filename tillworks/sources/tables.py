"""Read the retailer's tables from a single directory using their explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.errors import MissingInputError
from tillworks.filesystem import Folder
from tillworks.session import configure_session
from tillworks.sources.buckets import find_bucket_count, read_bucketed
from tillworks.sources.warehouse import DocumentTable, EntityTable


@dataclass(frozen=True)
class FixedTable:
    """An immutable entity table with the same read interface as `EntityTable`."""

    entity: schemas.Entity
    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        return self.rows.join(keys_df, self.entity.keys[0], "left_semi")


LiveTable = EntityTable | FixedTable


@dataclass(frozen=True)
class Tables:
    """Lazily loaded tables under `folder`, each pinned to its state at first access.

    A table is plain Parquet at `<name>.parquet`, a bucketed table at `<name>.<n>-buckets`, or a keyed table
    at `<name>` maintained by a streaming job. Batch jobs read all three the same way. Creating an instance
    also applies the library's planner settings to the session.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @cached_property
    def products(self) -> DataFrame:
        return self.entity(schemas.PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.entity(schemas.CUSTOMERS)

    @cached_property
    def sales(self) -> DataFrame:
        return self.entity(schemas.SALES)

    @cached_property
    def lines(self) -> DataFrame:
        return self.entity(schemas.SALE_LINES)

    @cached_property
    def documents(self) -> DataFrame:
        if schemas.DOCUMENTS_TABLE in self._names:
            return DocumentTable(self.spark, self.folder).read()
        return self._plain(schemas.DOCUMENTS_TABLE, schemas.DOCUMENT_SCHEMA)

    @cached_property
    def order_extract(self) -> DataFrame:
        return self._plain("order_extract", schemas.ORDER_EXTRACT_SCHEMA)

    @cached_property
    def extract_files(self) -> DataFrame:
        return self._plain("extract_files", schemas.EXTRACT_FILES_SCHEMA)

    @cached_property
    def entity_files(self) -> DataFrame:
        return self._plain("entity_files", schemas.ENTITY_FILES_SCHEMA)

    @cached_property
    def entity_messages(self) -> DataFrame:
        return self._plain("erp_messages", schemas.MESSAGE_SCHEMA)

    @cached_property
    def document_messages(self) -> DataFrame:
        return self._plain("reco_messages", schemas.MESSAGE_SCHEMA)

    @property
    def is_bucketed(self) -> bool:
        """Whether sale lines are read from a table bucketed by `sale_id`."""
        return schemas.SALE_LINES.table not in self._names and bool(
            find_bucket_count(schemas.SALE_LINES, self._names)
        )

    def entity(self, entity: schemas.Entity) -> DataFrame:
        return self.live(entity).read()

    def live(self, entity: schemas.Entity) -> LiveTable:
        """Return a table handle for streaming jobs that picks up newly ingested data on each read."""
        if entity.table in self._names:
            return EntityTable(self.spark, self.folder, entity)
        if num_buckets := find_bucket_count(entity, self._names):
            return FixedTable(
                entity, read_bucketed(self.spark, self.folder, entity, num_buckets)
            )
        return FixedTable(entity, self._plain(entity.table, entity.stored_columns))

    @cached_property
    def _names(self) -> list[str]:
        return Folder(self.spark, self.folder).names()

    def _plain(self, name: str, columns: schemas.Columns) -> DataFrame:
        if f"{name}.parquet" not in self._names:
            raise MissingInputError(f"There is no table {name} in {self.folder}.")
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )
