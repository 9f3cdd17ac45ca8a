"""Tests for execution behavior shared by all operators: efficient query plans and UTF-8 sanitization."""

import re

import pytest

from tests.support import collect_tuples
from tillworks.llm import queries
from tillworks.llm.__main__ import main
from tillworks.llm.fingerprints import with_fingerprint


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.benchmark_contamination]
)
def test_plan_has_single_column_pruned_scan_and_no_shuffle(spark, tiny_tables, query):
    plan = (
        query(spark, tiny_tables)
        .filter("n_words > 5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert re.findall(r"\w*EvalPython|Exchange", plan) == ["ArrowEvalPython"]


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # The first text has a deliberately invalid byte, and the second has U+FFFD in its place.
    texts_df = spark.sql(
        "SELECT explode(array(string(X'61FF62'), string(X'61EFBFBD62'), '', NULL)) AS text"
    )
    assert collect_tuples(
        with_fingerprint(texts_df).groupBy("fingerprint").count(), "count"
    ) == [(2,), (2,)]


def test_job_runs_from_command_line(spark, tiny_tables, tmp_path):
    main(["licenses", tiny_tables, f"{tmp_path}/licenses"], spark)
    docs_df = queries.read_table(spark, tiny_tables, "documents")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/licenses"), "doc_id"
    ) == collect_tuples(docs_df, "doc_id")
