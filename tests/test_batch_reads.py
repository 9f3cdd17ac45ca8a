"""Tests for how streaming micro-batches read large tables."""

from unittest.mock import Mock

from tests.support import make_messages_df, collect_tuples
from tests.test_maintained import process_changes
from tillworks.operators import arrivals
from tillworks.schemas import PRODUCTS, SALE_LINES, SALES
from tillworks.streaming.arrivals import LateLineMatcher
from tillworks.streaming.ingest import EntityIngest


def test_sale_history_is_read_once_per_batch(spark, tmp_path, monkeypatch):
    job = LateLineMatcher(spark, str(tmp_path))
    monkeypatch.setattr(
        arrivals, "verdicts", verdicts_spy := Mock(wraps=arrivals.verdicts)
    )
    process_changes(
        spark, job, (SALE_LINES, {"sale_id": 1, "line_n": 1}), (SALES, {"sale_id": 1})
    )
    events_df, history_df, _ = verdicts_spy.call_args.args
    assert not any(
        str(tmp_path) in path
        for path in events_df.inputFiles() + history_df.inputFiles()
    )
    assert job.current().select("outcome", "lines_seen").collect() == [("ready", 1)]


def test_entity_messages_are_read_from_splittable_files(spark, tmp_path, monkeypatch):
    job = EntityIngest(spark, str(tmp_path))
    products_table = job.tables[PRODUCTS]
    monkeypatch.setattr(
        products_table, "upsert", upsert_spy := Mock(wraps=products_table.upsert)
    )
    job.process(
        job.prepare(
            make_messages_df(
                spark, PRODUCTS.topic, [{"product_id": 7, "name": "Tea"}, {}]
            )
        ),
        "first",
    )
    assert upsert_spy.call_args.args[0].inputFiles()
    assert collect_tuples(products_table.read(), "product_id", "name") == [(7, "Tea")]
    assert collect_tuples(job.rejects.read(), "reason") == [("missing_key",)]
