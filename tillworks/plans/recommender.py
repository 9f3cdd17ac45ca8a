"""Training, scoring and evaluation queries for the item-to-item model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.jobs import recommender
from tillworks.operators import (
    bundles,
    cold_start,
    evaluation,
    graph,
    messages,
    scoring,
    similarity,
)
from tillworks.operators.baskets import symmetrize_pairs
from tillworks.operators.scoring import Scorer
from tillworks.operators.similarity import (
    DEFAULT_TRAINING,
    SimilarityModel,
    TrainingBaskets,
    TrainingOptions,
)
from tillworks.schemas import SALE_LINES, SALES, Entity
from tillworks.scratch import new_scratch_path
from tillworks.session import run_concurrently
from tillworks.sources.model_store import ModelStore
from tillworks.sources.tables import Tables
from tillworks.sources.warehouse import DocumentTable, EntityTable

_HALF_LIFE = DEFAULT_TRAINING.half_life_months


def training_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's product set, timestamp and recency weight."""
    return similarity.build_weighted_baskets(
        _load_training_baskets(spark, folder), _HALF_LIFE
    )


def item_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sold product's weighted support and whether it meets the minimum support."""
    support = similarity.compute_item_support(
        _load_training_baskets(spark, folder), _HALF_LIFE
    )
    return support.withColumn(
        "meets_minimum", F.col("support") >= DEFAULT_TRAINING.min_support
    )


def product_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and recency-weighted co-occurrence counts for each product pair."""
    pairs = similarity.compute_cooccurrence(
        _load_training_baskets(spark, folder), _HALF_LIFE
    )
    return symmetrize_pairs(pairs, "product_id", "other_id")


def train_similarity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then read back each product's neighbours."""
    tables = Tables(spark, folder)
    store = ModelStore(spark, new_scratch_path(spark, "model"))
    recommender.train_model(tables.lines, tables.sales, store)
    return store.neighbors_if_any()


def similarity_without_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's neighbours with all baskets weighted equally."""
    baskets = TrainingBaskets.of(Tables(spark, folder).lines, sales=None)
    return similarity.fit(
        baskets, TrainingOptions(half_life_months=0)
    ).neighbors.selectExpr(
        "product_id",
        "neighbor_id",
        "baskets AS shared_baskets",
        "similarity",
        "neighbor_rank",
    )


def recommend_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write a recommendation document per sale and return its top five products with their labels."""
    tables = Tables(spark, folder)
    target = DocumentTable(spark, new_scratch_path(spark, "warehouse"))
    documents = recommender.score_history(tables, _model(tables), target)
    return documents.selectExpr(
        "sale_id", "customer_id", "inline(recommendations)"
    ).selectExpr(
        "sale_id",
        "ranking",
        "customer_id",
        "product_id",
        "product_name",
        "category",
        "score",
        "score_percentage",
        "confidence_percentage",
        "ranking_percentage",
    )


def rescore_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore a copy of the stored documents and return their old and new recommendations."""
    tables = Tables(spark, folder)
    target = DocumentTable(spark, new_scratch_path(spark, "warehouse"))
    model, _ = run_concurrently(
        spark, lambda: _model(tables), lambda: target.seed(tables.documents)
    )
    return recommender.rescore_documents(tables, model, target)


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's recommendations with the purchased products that contributed to them."""
    tables = Tables(spark, folder)
    neighbors = _model(tables).neighbors
    return scoring.explain(
        Scorer.of(neighbors).rank(tables.lines), tables.lines, neighbors
    )


def recommend_for_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products that each customer has never bought."""
    tables = Tables(spark, folder)
    scorer = Scorer.of(_model(tables).neighbors)
    return scoring.recommend_for_customers(tables.lines, tables.sales, scorer)


def evaluate_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit rate on the latest three months for several half-lives."""
    tables = Tables(spark, folder)
    return evaluation.hit_rates(tables.lines, tables.sales)


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products in each category that the model can serve or recommend."""
    tables = Tables(spark, folder)
    return evaluation.coverage(_model(tables), tables.products)


def retrain_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archived messages, retrain the model, and compare each product's old and new neighbours."""
    tables = Tables(spark, folder)
    warehouse_path = new_scratch_path(spark, "warehouse")
    store = ModelStore(spark, new_scratch_path(spark, "model"))

    def ingest_entity(entity: Entity) -> DataFrame:
        table = EntityTable(spark, warehouse_path, entity)
        table.seed(tables.entity(entity))
        table.upsert(messages.decode_entity_changes(tables.entity_messages, entity))
        return table.read()

    lines, sales, _ = run_concurrently(
        spark,
        lambda: ingest_entity(SALE_LINES),
        lambda: ingest_entity(SALES),
        lambda: recommender.train_model(tables.lines, tables.sales, store),
    )
    return recommender.retrain_model(lines, sales, store)


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each product not in the model, return the neighbours of the modelled product closest by name."""
    tables = Tables(spark, folder)
    return cold_start.recommend_from_proxies(tables.products, _model(tables).neighbors)


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into families, the connected components over high-similarity edges."""
    return graph.find_product_families(_model(Tables(spark, folder)).neighbors)


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's weighted PageRank in the similarity graph."""
    return graph.centrality(_model(Tables(spark, folder)).neighbors)


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return itemsets of two to four products that appear in at least 20 baskets, with their lift."""
    return bundles.find_frequent_bundles(Tables(spark, folder).lines)


def next_purchase_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, return the five products its buyers most often purchase in their next sale."""
    return recommender.store_next_purchases(
        Tables(spark, folder), new_scratch_path(spark, "follow-ups")
    )


def _load_training_baskets(spark: SparkSession, folder: str) -> TrainingBaskets:
    tables = Tables(spark, folder)
    return TrainingBaskets.of(tables.lines, tables.sales)


def _model(tables: Tables) -> SimilarityModel:
    return similarity.train(tables.lines, tables.sales)
