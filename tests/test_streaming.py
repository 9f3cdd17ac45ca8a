"""Tests for streaming jobs with out-of-order delivery, duplicate messages and batch failures."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    message,
    collect_tuples,
)
from tillworks import schemas
from tillworks.operators import messages, reports
from tillworks.operators.filters import SaleFilter
from tillworks.plans import ingestion_sql, streams_sql
from tillworks.schemas import PRODUCTS, SALE_LINES, SALES
from tillworks.sources.tables import FixedTable, Tables
from tillworks.sources.topics import ArchiveReplay, FileTopics
from tillworks.sources.warehouse import EntityTable
from tillworks.streaming.arrivals import BasketTracker, LateLineMatcher
from tillworks.streaming.ingest import EntityIngest
from tillworks.streaming.live_views import LiveSalesViews
from tillworks.streaming.published import (
    FeedAnalysis,
    RecommendationCounts,
    RecommendationFeed,
)
from tillworks.streaming.redelivery import SeenMessages
from tillworks.streaming.totals import (
    BasketCounts,
    BestSellers,
    DailySummary,
    HourlyStoreRevenue,
)

FEED_COLUMNS = (
    "feed_position",
    "origin",
    "sale_id",
    "entry_count",
    "msg_time",
    "total_received",
)


class FakeBatchSource:
    """A file-based streaming source that emits one micro-batch per delivery."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.path = f"{tmp_path}/erp_messages.parquet"
        self.checkpoint = f"{tmp_path}/checkpoint"

    def read_stream(self, topics):
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.MESSAGE_SCHEMA))
        return reader.option("maxFilesPerTrigger", 1).parquet(self.path)

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.path)

    def run(self, job, *batches):
        for batch in batches:
            self.deliver(make_df(self.spark, schemas.MESSAGE_SCHEMA, batch))
        job.run(self, self.checkpoint)


def run_with_injected_faults(spark, folder, tmp_path, job_factory):
    """Run a job with out-of-order and duplicate messages, crash it after a batch is written, then restart it."""
    tables = Tables(spark, folder)
    source = FakeBatchSource(spark, tmp_path)
    archive_df = tables.entity_messages.union(
        tables.document_messages.filter("topic != 'erp.sales'")
    )
    source.deliver(archive_df.filter("msg_offset % 2 = 1"))
    source.deliver(archive_df.filter("msg_offset % 2 = 0 OR msg_offset % 3 = 0"))
    failing_job = job_factory()
    original_process = failing_job.process

    def process_then_fail(df, batch_id):
        original_process(df, batch_id)
        if batch_id.endswith("-1"):
            raise ConnectionError("lost before the checkpoint")

    failing_job.process = process_then_fail
    failing_job.seed(tables)
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        source.run(failing_job)
    restarted_job = job_factory()
    restarted_job.seed(tables)
    source.run(restarted_job)
    return restarted_job


@pytest.mark.parametrize(
    ("job_type", "result", "sql"),
    [
        (DailySummary, DailySummary.current, streams_sql.STREAM_DAILY_SUMMARY),
        (
            HourlyStoreRevenue,
            HourlyStoreRevenue.current,
            streams_sql.STREAM_HOURLY_STORE_REVENUE,
        ),
        (BasketCounts, BasketCounts.current, streams_sql.STREAM_COOCCURRENCE),
        (BasketTracker, BasketTracker.current, streams_sql.STREAM_COMPLETE_BASKETS),
        (
            LiveSalesViews,
            lambda job: job.views["figures"].read(),
            streams_sql.LIVE_SALES_VIEWS,
        ),
        (
            RecommendationCounts,
            RecommendationCounts.current,
            streams_sql.STREAM_RECOMMENDATION_COUNTS,
        ),
        (
            RecommendationFeed,
            lambda job: job.feed.read().select(*FEED_COLUMNS),
            streams_sql.RECOMMENDATION_FEED,
        ),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_jobs_tolerate_reordering_duplicates_and_restarts(
    spark, awkward_tables, tmp_path, job_type, result, sql
):
    job = run_with_injected_faults(
        spark, awkward_tables, tmp_path, lambda: job_type(spark, f"{tmp_path}/state")
    )
    assert_matches_sql(result(job), awkward_tables, sql)


def test_best_sellers_count_redeliveries_but_not_batch_retries(
    spark, awkward_tables, tmp_path
):
    job = run_with_injected_faults(
        spark, awkward_tables, tmp_path, lambda: BestSellers(spark, f"{tmp_path}/state")
    )
    counts_df = job.current().selectExpr("product_id", "est_lines AS lines")
    assert_matches_sql(counts_df, tmp_path, streams_sql.DELIVERED_LINES_PER_PRODUCT)


def test_ingestion_recovers_from_faults_and_sequences_new_sales_last(
    spark, awkward_tables, tmp_path
):
    job = run_with_injected_faults(
        spark,
        awkward_tables,
        tmp_path,
        lambda: EntityIngest(spark, f"{tmp_path}/state"),
    )
    ingested = Tables(spark, f"{tmp_path}/state")
    with_clause = f"WITH {ingestion_sql.DECODED_CTES}"
    for entity in schemas.ENTITIES:
        merged_sql = f"{with_clause} SELECT * EXCLUDE (outcome) FROM ({ingestion_sql.upsert_sql(entity)})"
        assert_matches_sql(
            ingested.entity(entity).select(*entity.columns), awkward_tables, merged_sql
        )
    rejected_sql = f"""{with_clause} SELECT topic, msg_offset, msg_value, status AS reason
                   FROM decoded WHERE status NOT IN ('accepted', 'control')"""
    rejected_df = job.rejects.read().select(
        "topic", "msg_offset", "msg_value", "reason"
    )
    assert_matches_sql(rejected_df, awkward_tables, rejected_sql)
    initial_seqs = dict(
        collect_tuples(Tables(spark, awkward_tables).sales, "sale_id", "ingest_seq")
    )
    for sale_id, seq in collect_tuples(ingested.sales, "sale_id", "ingest_seq"):
        assert (
            seq == initial_seqs[sale_id]
            if sale_id in initial_seqs
            else seq > max(initial_seqs.values())
        )


def test_ingest_seq_increases_across_batches_and_is_immutable(spark, tmp_path):
    def ingest_batch(batch_id, *events):
        table = EntityTable(spark, str(tmp_path), SALES)
        records = [
            message(SALES.topic, {"sale_id": key}, offset, seconds=second)
            for key, offset, second in events
        ]
        table.upsert(
            messages.decode_entity_changes(
                make_df(spark, schemas.MESSAGE_SCHEMA, records), SALES
            ),
            batch_id,
        )
        return dict(collect_tuples(table.read(), "sale_id", "ingest_seq"))

    first = ingest_batch("b0", (1, 7, 50), (2, 9, 40), (3, 8, 40))
    second = ingest_batch("b1", (1, 1, 1), (4, 2, 2))
    assert (
        sorted(second, key=second.get) == [3, 2, 1, 4]
        and first.items() <= second.items()
    )
    assert (
        ingest_batch("b1", (1, 1, 1), (4, 2, 2))
        == ingest_batch("b2", (4, 2, 2))
        == second
    )


def test_sales_published_together_get_unique_ingest_seq(spark, tmp_path):
    topics = FileTopics(spark, f"{tmp_path}/topics")
    job = EntityIngest(spark, f"{tmp_path}/tables")
    sales_df = make_df(
        spark, SALES.columns, [{"sale_id": key} for key in range(100)]
    ).coalesce(1)
    topics.publish(SALES.topic, messages.encode(sales_df, SALES))
    job.run(topics, f"{tmp_path}/checkpoint")
    stored_df = job.tables[SALES].read()
    assert stored_df.select("ingest_seq").distinct().count() == 100
    assert collect_tuples(reports.get_latest_sales(stored_df, 3), "sale_id") == [
        (97,),
        (98,),
        (99,),
    ]


def test_deduplication_tracks_offsets_in_compact_bitmaps(spark, tmp_path):
    def make_offsets(start, end):
        return spark.range(start, end).selectExpr(
            "'topic' AS topic", "0 AS msg_partition", "id AS msg_offset"
        )

    seen = SeenMessages(spark, str(tmp_path))
    seen.first_deliveries(
        make_offsets(0, 1_000_000).filter("msg_offset NOT IN (5, 32768)"), "b0"
    )
    retry_df = (
        make_offsets(-1, 9)
        .union(make_offsets(32_760, 32_770))
        .union(make_offsets(999_999, 1_000_001))
        .union(make_offsets(5, 6))
    )
    for _ in range(2):
        assert collect_tuples(seen.first_deliveries(retry_df, "b1"), "msg_offset") == [
            (-1,),
            (5,),
            (32_768,),
            (1_000_000,),
        ]
    assert seen.first_deliveries(retry_df, "b2").isEmpty()
    assert seen.bitmaps.read().count() == 32


def test_feed_analysis_reports_feed_and_all_documents_separately(spark, tmp_path):
    def make_document(offset, *entries):
        return message(
            schemas.RECOMMENDATIONS_TOPIC, {"recommendations": entries}, offset
        )

    seed_documents = [
        {
            "sale_id": 1,
            "recommendations": [{"product_id": 7, "name": "Stored", "score": 20.0}],
        }
    ]
    make_df(spark, schemas.DOCUMENT_SCHEMA, seed_documents).write.parquet(
        f"{tmp_path}/reco_documents.parquet"
    )
    catalogue = FixedTable(
        PRODUCTS,
        make_df(spark, PRODUCTS.columns, [{"product_id": 8, "name": "Listed"}]),
    )
    job = FeedAnalysis(spark, f"{tmp_path}/state", catalogue, length=2)
    job.seed(Tables(spark, str(tmp_path)))
    mistyped_entry = {"product_id": 8, "score": "3", "name": 5}
    latest_doc = make_document(
        9,
        mistyped_entry,
        {"product_id": 7, "name": "New", "relevancia": 2},
        "no object",
    )
    earliest_doc = make_document(1, {"product_id": 7, "name": "Old", "score": 3})
    FakeBatchSource(spark, tmp_path).run(
        job, [latest_doc, make_document(8)], [latest_doc, earliest_doc]
    )

    views_df = job.current()
    metrics_df = views_df.filter("view_name = 'figures'").select(
        "scope", views_df.colRegex("`.*_(count|products|score)`")
    )
    assert_same_rows(
        metrics_df.collect(),
        [("all", 5, 4, 2, 5.0, 0.0, 20.0), ("feed", 3, 2, 2, 2 / 3, 0.0, 2.0)],
    )
    bins = collect_tuples(
        views_df.filter("view_name = 'histogram'"),
        "scope",
        "row_position",
        "entry_count",
    )
    assert len(bins) == 40 and [row[1:] for row in bins if row[2]] == [
        (1, 2),
        (3, 1),
        (4, 1),
        (20, 1),
        (1, 2),
        (20, 1),
    ]
    assert collect_tuples(
        views_df.filter("view_name = 'top'"),
        "scope",
        "row_position",
        "product_name",
        "entry_count",
    ) == [
        ("all", 1, "New", 3),
        ("all", 2, "Listed", 1),
        ("feed", 1, "New", 1),
        ("feed", 2, "Listed", 1),
    ]


def test_expiry_is_retracted_when_on_time_line_is_delivered_late(
    spark, awkward_tables, tmp_path
):
    job = run_with_injected_faults(
        spark,
        awkward_tables,
        tmp_path,
        lambda: LateLineMatcher(spark, f"{tmp_path}/state"),
    )
    assert_matches_sql(job.current(), awkward_tables, streams_sql.LATE_LINES_RETRY)
    expired_sql = f"""SELECT sale_id, msg_partition, msg_offset
                  FROM ({streams_sql.LATE_LINES_RETRY}) WHERE outcome = 'expired'"""
    assert_matches_sql(job.rejects(), awkward_tables, expired_sql)


def sale_message(sale_id, offset, customer_id=None):
    return message(
        SALES.topic, {"sale_id": sale_id, "customer_id": customer_id}, offset
    )


def test_latest_sales_are_selected_by_first_arrival_before_filtering(spark, tmp_path):
    job = LiveSalesViews(spark, f"{tmp_path}/views", SaleFilter(store="A"), latest=2)
    source = FakeBatchSource(spark, tmp_path)

    def run_and_list_sales(*events):
        batch = [
            message(SALES.topic, {"sale_id": key, "store_id": store}, offset)
            for offset, key, store in events
        ]
        source.run(job, batch)
        return [
            sale_id
            for _, sale_id in collect_tuples(
                job.views["listing"].read(), "list_position", "sale_id"
            )
        ]

    assert run_and_list_sales((1, 10, "A"), (2, 20, "A"), (3, 30, "A")) == [30, 20]
    assert run_and_list_sales((4, 40, "B"), (5, 10, "A")) == [30]
    assert run_and_list_sales((0, 40, "A")) == [30, 20]
    assert job.views["completeness"].read().first().row_count == 2


def test_running_job_discovers_new_topics(spark, tmp_path):
    topics = FileTopics(spark, f"{tmp_path}/topics")
    job = EntityIngest(spark, f"{tmp_path}/tables")
    query = job.start(topics, f"{tmp_path}/checkpoint", interval="100 milliseconds")
    try:
        for stock in (5, 4):
            product_df = make_df(
                spark, PRODUCTS.columns, [{"product_id": 1, "stock": stock}]
            )
            topics.publish(PRODUCTS.topic, messages.encode(product_df, PRODUCTS))
            # Wait twice: the first call may return on a trigger whose file listing predates the new files.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_tuples(
                Tables(spark, f"{tmp_path}/tables").products, "stock"
            ) == [(stock,)]
    finally:
        query.stop()


def test_archive_is_replayed_exactly_once_in_multiple_batches(
    spark, small_tables, tmp_path
):
    archive_df = Tables(spark, small_tables).entity_messages
    batch_sizes = []
    job = BestSellers(spark, f"{tmp_path}/state")
    job.prepare, job.process = (lambda df: df), (
        lambda df, batch_id: batch_sizes.append(df.count())
    )
    for _ in range(2):
        job.run(
            ArchiveReplay(archive_df, f"{tmp_path}/replay"), f"{tmp_path}/checkpoint"
        )
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes) == archive_df.filter(f"topic = '{SALE_LINES.topic}'").count()
    )
