from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import START, make_df, count_scanned_rows, collect_tuples
from tillworks import schemas
from tillworks.errors import MissingInputError
from tillworks.jobs.publish import publish_folder, publish_landed_files
from tillworks.operators.upsert import keep_last_by, summed
from tillworks.scratch import materialize, short_lived_scratch
from tillworks.sources import csv_files, topics, versions
from tillworks.sources.keyed_table import REVISION, KeyedTable
from tillworks.sources.versions import SnapshotTable

COUNTS_SCHEMA = {"id": "bigint", "n": "bigint"}


def counts(spark, values):
    return spark.createDataFrame(
        list(values.items()), schemas.to_ddl(COUNTS_SCHEMA)
    ).coalesce(1)


def inject_failure(df):
    return df.filter("isnull(assert_true(rand() < 0, 'stopped midway'))")


def test_retried_batch_is_idempotent_and_returns_same_diff(spark, tmp_path):
    for _ in range(2):
        table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], summed)
        table.seed(counts(spark, {1: 10, 2: 20, 3: 30}))
        table.upsert(counts(spark, {1: -10, 2: 1, 4: 4}), "batch-0")
        diff_df = table.last_difference()
        assert collect_tuples(diff_df, "sign", "id", "n") == [
            (-1, 1, 10),
            (-1, 2, 20),
            (1, 2, 21),
            (1, 4, 4),
        ]
        assert collect_tuples(table.read()) == [(2, 21), (3, 30), (4, 4)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], summed)
    table.seed(counts(spark, {1: 10}))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.upsert(inject_failure(counts(spark, {1: 5})), "batch-0")
    assert collect_tuples(table.read()) == [(1, 10)]
    table.upsert(counts(spark, {1: 5}), "batch-0")
    assert collect_tuples(table.read()) == [(1, 15)]


def test_lookup_scan_size_does_not_scale_with_table_size(spark, tmp_path):
    def measure_lookup_scan(size):
        table = KeyedTable(
            spark,
            f"{tmp_path}/{size}",
            COUNTS_SCHEMA,
            ["id"],
            summed,
            max_unsorted_rows=0,
        )
        table.seed(spark.range(size).selectExpr(f"id * 7919 % {size} AS id", "1L AS n"))
        table.upsert(counts(spark, {0: 1, -1: 1}))
        lookup_keys = dict.fromkeys(
            [-1, *range(0, size, size // 20), *range(size - 500, size)], 1
        )
        matched_df = table.lookup(counts(spark, lookup_keys))
        assert dict(matched_df.collect()) == lookup_keys | {0: 2}
        return count_scanned_rows(matched_df)

    small_scan = measure_lookup_scan(200_000)
    large_scan = measure_lookup_scan(2_000_000)
    assert small_scan < 30_000 and large_scan < 1.2 * small_scan


def test_compaction_skips_snapshot_and_larger_compacted_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["id"], summed, max_change_sets=2
    )
    table.seed(spark.range(200_000).selectExpr("id", "1L AS n"))
    table.upsert(spark.range(20_000).selectExpr("id", "1L AS n"))
    for _ in range(6):
        table.upsert(counts(spark, {7: 1, -1: 1}))
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (200_001, 220_012)
    active_versions = {
        Path(file).parent.name.partition("-")[2] for file in table.read().inputFiles()
    }
    assert active_versions == {"snapshot", "folded-2", "folded-7", "changes"}

    folder = versions.VersionedFolder(spark, str(tmp_path))
    assert folder.superseded() == []
    assert [version.number for version in folder.superseded(timedelta(0))] == [
        2,
        3,
        5,
        6,
        7,
        8,
        9,
    ]


def test_cleanup_bounds_version_count_and_preserves_versions_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "RETENTION", timedelta(0))

    def open_table():
        columns = {**COUNTS_SCHEMA, REVISION: "bigint"}
        return KeyedTable(
            spark,
            str(tmp_path),
            columns,
            ["id"],
            keep_last_by(REVISION),
            max_change_sets=2,
        )

    open_table().seed(counts(spark, {1: 0, 2: 0}))
    previous_run_paths = set(tmp_path.iterdir())
    table = open_table()
    for n in range(12, 0, -1):
        table.upsert(counts(spark, {1: n}))
    assert collect_tuples(table.read(), "id", "n") == [(1, 1), (2, 0)]
    assert previous_run_paths <= set(tmp_path.iterdir())
    assert len(list(tmp_path.glob("*.committed"))) <= 7


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(counts(spark, {1: 1}))
    table.replace(counts(spark, {}), unless_empty=True)
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(inject_failure(counts(spark, {2: 2})))
    assert collect_tuples(table.read()) == [(1, 1)]
    table.replace(counts(spark, {3: 3}), "batch-0")
    assert collect_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [(3, 3)]
    assert collect_tuples(table.read_before("batch-0")) == [(1, 1)]


def test_batch_scratch_directories_are_cleaned_up(spark):
    long_lived_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        file = Path(urlparse(materialize(spark.range(3), "brief").inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert long_lived_df.count() == 3


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert (
        materialize(session.range(1), "rows")
        .inputFiles()[0]
        .startswith(tmp_path.as_uri())
    )


def test_scratch_falls_back_to_warehouse_dir_in_local_mode(spark, monkeypatch):
    session = spark.newSession()
    conf = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    monkeypatch.setattr(session.conf, "get", conf.get)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    file = urlparse(materialize(session.range(1), "rows").inputFiles()[0]).path
    assert file.startswith(urlparse(conf["spark.sql.warehouse.dir"]).path)


def test_order_file_encoding_is_detected_per_file(spark, tmp_path):
    header = ",".join(schemas.EXTRACT_HEADERS.values())
    filler = "9,plain\r\n" * 3_000
    (tmp_path / "a b.csv").write_bytes(
        f'{header}\r\n{filler}1,"é ""b"", c"\r\n'.encode("latin-1")
    )
    (tmp_path / "c.csv").write_bytes(f'{header}\n2,"é\n日"\nx,y\n'.encode("utf-8-sig"))
    lines_df = csv_files.read_order_lines(spark, str(tmp_path)).distinct()
    assert collect_tuples(lines_df, "row_id", "order_code") == [
        (None, "y"),
        (1, 'é "b", c'),
        (2, "é\n日"),
        (9, "plain"),
    ]


class RecordingSink:
    def __init__(self):
        self.topics = []

    def publish(self, topic, messages_df):
        self.topics.append(topic)
        return messages_df.count()


def test_publish_validates_input_and_sends_products_first(spark, tmp_path):
    def write_csv(entity, *records):
        (tmp_path / f"{entity.name}.csv").write_text(
            "\n".join([",".join(entity.columns), *records])
        )

    sink = RecordingSink()
    for entity in schemas.ENTITIES[:3]:
        write_csv(entity, "1")
    with pytest.raises(MissingInputError, match="no sales_items file"):
        publish_folder(spark, str(tmp_path), sink)
    write_csv(schemas.SALE_LINES)
    with pytest.raises(MissingInputError, match="no sale lines"):
        publish_folder(spark, str(tmp_path), sink)
    with pytest.raises(MissingInputError, match="no products file"):
        publish_landed_files(make_df(spark, schemas.ENTITY_FILES_SCHEMA, []), sink)
    assert sink.topics == []
    write_csv(schemas.SALE_LINES, "1,1", "1,1")
    published_counts = publish_folder(spark, str(tmp_path), sink)
    assert published_counts == {
        "erp.products": 1,
        "erp.customers": 1,
        "erp.sales": 1,
        "erp.sales_items": 2,
    }
    assert sink.topics[0] == "erp.products"


def test_file_topics_assign_increasing_offsets(spark, tmp_path):
    file_topics = topics.open_topics(spark, str(tmp_path))
    for value in ("earlier", "later"):
        batch_df = spark.range(50, numPartitions=3).selectExpr(
            "'k' AS msg_key", f"'{value}' AS msg_value"
        )
        assert file_topics.publish("erp.sales", batch_df) == 50
    file_topics.publish("erp.sales_items", batch_df)
    published = collect_tuples(
        file_topics.read(["erp.sales"]), "msg_offset", "msg_partition", "msg_value"
    )
    assert [value for *_, value in published] == ["earlier"] * 50 + ["later"] * 50
    assert len(set(published)) == 100


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_topics = topics.open_topics(spark, "kafka://broker.example:9092")
    assert kafka_topics.reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000000",
    }
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame([(None, "é".encode(), "a", 1, 2, START)], schema)
    messages_df = topics.from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == schemas.MESSAGE_SCHEMA
    assert messages_df.first()[:5] == ("a", None, "é", 1, 2)
