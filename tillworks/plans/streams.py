"""Queries that replay archived messages through a streaming job and return its final state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.lookup import SaleLookup
from tillworks.jobs.recommender import train_model
from tillworks.operators import documents, messages
from tillworks.operators.relational import union_all
from tillworks.schemas import (
    CUSTOMERS,
    MESSAGE_ID_COLUMNS,
    MONEY,
    MONEY_TOTAL,
    PRODUCTS,
    RECOMMENDATIONS_TOPIC,
    SALE_LINES,
    SALES,
    Entity,
)
from tillworks.scratch import materialize, new_scratch_path
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.model_store import ModelStore
from tillworks.sources.tables import Tables
from tillworks.sources.topics import ArchiveReplay, FileTopics
from tillworks.sources.warehouse import EntityTable
from tillworks.streaming.arrivals import (
    BasketTracker,
    IngestingRecommender,
    LateLineMatcher,
    RepairingRecommender,
)
from tillworks.streaming.history import DimensionHistory
from tillworks.streaming.ingest import EntityIngest
from tillworks.streaming.job import Monitor, StreamJob
from tillworks.streaming.live_views import LiveSalesViews
from tillworks.streaming.marts import MartMaintainer
from tillworks.streaming.model import ModelMaintainer
from tillworks.streaming.profile import SalesProfile
from tillworks.streaming.published import (
    FeedAnalysis,
    RecommendationCounts,
    RecommendationFeed,
)
from tillworks.streaming.recommend import SaleRecommender
from tillworks.streaming.totals import (
    BasketCounts,
    BestSellers,
    DailySummary,
    HourlyStoreRevenue,
)

# Per-entity SQL expressions for the ingestion overview: (label, related ID, amount).
_OVERVIEW = {
    PRODUCTS: ("name", "NULL", "unit_price"),
    CUSTOMERS: ("email", "NULL", "NULL"),
    SALES: ("store_id", "customer_id", "total_amount"),
    SALE_LINES: ("NULL", "product_id", "net_amount"),
}
# The common schema used to union all marts, followed by the mapping from mart-specific column names to it.
_MART_ROW = {
    "sale_date": "date",
    "store_id": "string",
    "product_id": "bigint",
    "customer_id": "bigint",
    "category": "string",
    "subcategory": "string",
    "mart_rank": "int",
    "total_sales": MONEY_TOTAL,
    "total_revenue": "double",
    "total_orders": "bigint",
    "total_items": "bigint",
    "total_quantity": "double",
    "avg_order_value": "double",
    "distinct_count": "bigint",
    "first_purchase": "timestamp_ntz",
    "last_purchase": "timestamp_ntz",
}
_MART_SYNONYMS = {
    "total_spent": "total_sales",
    **dict.fromkeys(("revenue_rank", "spend_rank"), "mart_rank"),
    **dict.fromkeys(
        ("total_customers", "unique_customers", "stores_visited"), "distinct_count"
    ),
}
_LOOKUPS = 3


def ingest_entity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the entity messages and return an overview of every row in the four entity tables."""
    job = EntityIngest(spark, new_scratch_path(spark, "warehouse"))
    _replay(job, Tables(spark, folder))
    return union_all(
        _build_entity_overview(entity, table.read_with_origin())
        for entity, table in job.tables.items()
    )


def recommend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendation document for each streamed sale, scored after all lines are ingested."""
    tables = Tables(spark, folder)
    warehouse = new_scratch_path(spark, "warehouse")
    sales, lines, products = (
        EntityTable(spark, warehouse, entity)
        for entity in (SALES, SALE_LINES, PRODUCTS)
    )

    def ingest_lines() -> None:
        lines.seed(tables.lines)
        lines.upsert(messages.decode_entity_changes(tables.entity_messages, SALE_LINES))

    seed_tasks = lambda: sales.seed(tables.sales), lambda: products.seed(
        tables.products
    )
    model_store, *_ = run_concurrently(
        spark, lambda: _train_and_store_model(tables), ingest_lines, *seed_tasks
    )
    sink = FileTopics(spark, new_scratch_path(spark, "topics"))
    job = SaleRecommender(
        spark, warehouse, model_store, sink, sales=sales, lines=lines, products=products
    )
    _replay(job, tables)
    return job.documents.read().selectExpr(
        "sale_id",
        "customer_id",
        "sale_timestamp",
        "basket_products",
        "recommendations.product_id AS recommended_products",
        "get(recommendations.score, 0) AS top_score",
        "algo",
        "created_at",
    )


def recommend_while_ingesting(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendation document for each streamed sale, using only the lines sent by scoring time."""
    tables = Tables(spark, folder)
    warehouse = new_scratch_path(spark, "warehouse")
    job = IngestingRecommender(
        spark, warehouse, _train_and_store_model(tables), tables.live(PRODUCTS)
    )
    _replay(job, tables)
    return job.served().selectExpr(
        "sale_id",
        "outcome",
        "lines_seen",
        "basket_products",
        "recommendations.product_id AS recommended_products",
    )


def repair_late_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamed sale's recommendations with and without its late-arriving lines."""
    tables = Tables(spark, folder)
    sink = FileTopics(spark, new_scratch_path(spark, "topics"))
    job = RepairingRecommender(
        spark,
        new_scratch_path(spark, "warehouse"),
        _train_and_store_model(tables),
        tables.live(PRODUCTS),
        sink,
    )
    _replay(job, tables)
    return job.report()


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of products and customers, with validity intervals and changed columns."""
    version_columns = (
        "entity",
        "entity_id",
        "version",
        "valid_from",
        "valid_to",
        "changed_columns",
    )
    history_df = _run_monitor(DimensionHistory, Tables(spark, folder))
    return history_df.select(
        *version_columns, "category", "unit_price", "stock", "segment", "city"
    )


def late_lines_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each sale message matched its lines immediately, on retry, or not at all."""
    return _run_monitor(LateLineMatcher, Tables(spark, folder))


def stream_complete_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each streamed sale reached the line count declared in its header."""
    return _run_monitor(BasketTracker, Tables(spark, folder))


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily sales mart, updated incrementally for late-arriving sales and corrections."""
    return _run_monitor(DailySummary, Tables(spark, folder))


def stream_hourly_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed revenue and late order counts per store and hour of sale."""
    return _run_monitor(HourlyStoreRevenue, Tables(spark, folder))


def stream_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return basket counts per product and product pair, updated incrementally from sale line messages."""
    return _run_monitor(BasketCounts, Tables(spark, folder))


def approx_stream_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent products in sale line messages using fixed-size state."""
    return _run_monitor(BestSellers, Tables(spark, folder))


def live_sales_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return live metrics for the 5,000 most recently inserted sales."""
    job = LiveSalesViews(spark, new_scratch_path(spark, "views"))
    _replay(job, Tables(spark, folder))
    return job.views["figures"].read()


def recommendation_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest recommendation documents and the total number received."""
    job = RecommendationFeed(spark, new_scratch_path(spark, "state"))
    _replay(job, Tables(spark, folder))
    return job.feed.read().select(
        "feed_position",
        "origin",
        "sale_id",
        "entry_count",
        "msg_time",
        "total_received",
    )


def live_feed_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary metrics, a score histogram and the top 20 products for the feed and for all documents."""
    tables = Tables(spark, folder)
    job = FeedAnalysis(spark, new_scratch_path(spark, "state"), tables.live(PRODUCTS))
    _replay(job, tables)
    return job.current()


def stream_recommendation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return recommendation counts and score statistics per product across published documents."""
    return _run_monitor(RecommendationCounts, Tables(spark, folder))


def maintain_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of all five marts, refreshed incrementally by recomputing only the affected months."""
    job = MartMaintainer(
        spark, new_scratch_path(spark, "warehouse"), new_scratch_path(spark, "marts")
    )
    _replay(job, Tables(spark, folder))
    return union_all(
        _align_mart_schema(name, table.read()) for name, table in job.marts.items()
    )


def maintain_similarity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served neighbors with support and pair weight, updated incrementally to match a full retrain."""
    job = ModelMaintainer(
        spark, new_scratch_path(spark, "warehouse"), new_scratch_path(spark, "model")
    )
    _replay(job, Tables(spark, folder))
    model = job.model.load(with_pair_weights=True)
    return model.neighbors.join(model.support, "product_id").select(
        "product_id",
        "neighbor_id",
        "similarity",
        "neighbor_rank",
        "support",
        "pair_weight",
    )


def maintain_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall and per-store sales statistics and completeness, updated as corrections arrive."""
    job = SalesProfile(
        spark, new_scratch_path(spark, "warehouse"), new_scratch_path(spark, "report")
    )
    _replay(job, Tables(spark, folder))
    return job.reports["profile"].read()


def lookup_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ingested header, customer and lines of every sale referenced by a published document."""
    tables = Tables(spark, folder)
    warehouse = new_scratch_path(spark, "warehouse")
    ingest_job = EntityIngest(spark, warehouse)
    ingest_job.seed(tables)
    ingest_job.process(ingest_job.prepare(tables.entity_messages), "archive")
    published_df = (
        documents.decode(tables.document_messages)
        .select(*MESSAGE_ID_COLUMNS, "sale_id")
        .distinct()
    )
    requests_df = materialize(
        published_df.selectExpr("sale_id", f"pmod(hash(sale_id), {_LOOKUPS}) AS turn"),
        "requests",
    )
    lookup = SaleLookup(Tables(spark, warehouse))
    batches = (requests_df.filter(f"turn = {i}") for i in range(_LOOKUPS))
    return union_all(map_concurrently(spark, lookup.records, batches))


def _run_monitor(
    monitor_factory: Callable[[SparkSession, str], Monitor], tables: Tables
) -> DataFrame:
    job = monitor_factory(tables.spark, new_scratch_path(tables.spark, "state"))
    _replay(job, tables)
    return job.current()


def _replay(job: StreamJob, tables: Tables) -> None:
    consumes_recommendations = RECOMMENDATIONS_TOPIC in job.topics
    archive_df = (
        tables.document_messages if consumes_recommendations else tables.entity_messages
    )
    folder = new_scratch_path(tables.spark, "replay")
    source = ArchiveReplay(archive_df, f"{folder}/messages")
    run_concurrently(
        tables.spark, lambda: job.seed(tables), lambda: source.lay_out(job.topics)
    )
    job.run(source, f"{folder}/checkpoint")


def _train_and_store_model(tables: Tables) -> ModelStore:
    model_store = ModelStore(tables.spark, new_scratch_path(tables.spark, "model"))
    train_model(tables.lines, tables.sales, model_store)
    return model_store


def _build_entity_overview(entity: Entity, df: DataFrame) -> DataFrame:
    label, related_id, amount = _OVERVIEW[entity]
    return df.selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.keys[0]} AS entity_id",
        "line_n" if entity is SALE_LINES else "0 AS line_n",
        "is_new",
        f"string({label}) AS label",
        f"bigint({related_id}) AS ref_id",
        f"cast({amount} AS {MONEY}) AS amount",
        " + ".join(f"int({name} IS NULL)" for name in entity.attributes)
        + " AS null_columns",
    )


def _align_mart_schema(mart_name: str, df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(_MART_SYNONYMS)
    columns = (
        name if name in renamed_df.columns else f"NULL::{dtype} AS {name}"
        for name, dtype in _MART_ROW.items()
    )
    return renamed_df.selectExpr(f"'{mart_name}' AS mart", *columns)
