"""End-to-end pipeline, from a flat order export to recommendations for every sale."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import RowCountError
from tillworks.filesystem import Folder
from tillworks.jobs.marts import refresh_marts
from tillworks.jobs.normalize import coded_table_path, normalize_orders
from tillworks.jobs.publish import publish_folder
from tillworks.jobs.recommender import score_history, train_model
from tillworks.operators.similarity import DEFAULT_TRAINING, TrainingOptions
from tillworks.schemas import ENTITIES, PRODUCTS, SALES, Entity
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import read_entity, read_order_lines
from tillworks.sources.model_store import ModelStore
from tillworks.sources.tables import Tables
from tillworks.sources.topics import FileTopics
from tillworks.sources.warehouse import DocumentTable, EntityTable
from tillworks.streaming.ingest import EntityIngest

log = logging.getLogger(__name__)


class EndToEndRun:
    """A resumable pipeline run that processes one export in one working directory.

    Each completed stage writes a marker file there. A rerun resumes from the first incomplete stage,
    and every stage is safe to retry after a partial failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract_path: str,
        work_dir: str,
        options: TrainingOptions = DEFAULT_TRAINING,
        charset: str | None = None,
    ) -> None:
        self._spark = spark
        self._extract = extract_path
        self._charset = charset
        self._folder = work_dir
        self._options = options
        self._entities = f"{work_dir}/entities"
        self._warehouse = f"{work_dir}/warehouse"
        self._topics = FileTopics(spark, f"{work_dir}/topics")
        self._model = ModelStore(spark, f"{work_dir}/model")

    def run(self) -> None:
        stages = (
            self.normalize,
            self.publish,
            self.ingest,
            self.marts,
            self.train,
            self.score,
        )
        marker_dir = Folder(self._spark, f"{self._folder}/finished")
        for stage in stages:
            if stage.__name__ not in marker_dir.names():
                log.info("Stage %s", stage.__name__)
                stage()
                marker_dir.create(stage.__name__)

    def normalize(self) -> None:
        normalize_orders(
            read_order_lines(self._spark, self._extract, self._charset), self._entities
        )

    def publish(self) -> None:
        publish_folder(self._spark, self._entities, self._topics)

    def ingest(self) -> None:
        EntityIngest(self._spark, self._warehouse).run(
            self._topics, f"{self._folder}/checkpoint"
        )
        map_concurrently(self._spark, self._settle, ENTITIES)

    def marts(self) -> None:
        refresh_marts(self._tables(), f"{self._folder}/marts")

    def train(self) -> None:
        tables = self._tables()
        train_model(tables.lines, tables.sales, self._model, self._options)

    def score(self) -> None:
        score_history(
            self._tables(),
            self._model.load(),
            DocumentTable(self._spark, self._warehouse),
        )

    def recommendations(self) -> DataFrame:
        """Return one row per sale and recommended product, with both surrogate ids and source codes."""
        sales, products = (
            self._spark.read.parquet(coded_table_path(self._entities, entity))
            for entity in (SALES, PRODUCTS)
        )
        return (
            self._tables()
            .documents.selectExpr("sale_id", "customer_id", "inline(recommendations)")
            .join(sales.select("sale_id", "order_code"), "sale_id")
            .join(products.select("product_id", "product_code"), "product_id")
            .select(
                "sale_id",
                "ranking",
                "order_code",
                "customer_id",
                "product_id",
                "product_code",
                "score",
            )
        )

    def _tables(self) -> Tables:
        return Tables(self._spark, self._warehouse)

    def _settle(self, entity: Entity) -> None:
        """Compact a table for downstream stages and check its row count against the source files."""
        table = EntityTable(self._spark, self._warehouse, entity)
        table.compact()
        table_count = table.read().count()
        source_count = read_entity(self._spark, self._entities, entity).count()
        if table_count != source_count:
            raise RowCountError(
                f"{entity.table} holds {table_count} rows, but its files hold {source_count}."
            )
