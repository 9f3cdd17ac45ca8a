from unittest.mock import Mock

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, collect_tuples
from tillworks.llm import decontamination, queries, queries_sql
from tillworks.llm.decontamination import (
    find_contamination,
    remove_documents,
    remove_spans,
)


def make_benchmark_df(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).coalesce(1)


@pytest.mark.parametrize("tables", ["odd_corpus", "small_tables"])
def test_contamination_matches_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )


def test_finds_contamination_when_benchmark_exceeds_broadcast_limit(spark, odd_corpus):
    tables = [
        queries.read_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    ]
    hits_df = find_contamination(*tables, max_broadcast_bytes=800).filter("n_hit > 0")
    assert collect_tuples(
        hits_df, "doc_id", "hit_spans", "item_ids", "contaminated"
    ) == [
        (0, [(20, 50)], ["10", "9"], True),
        (2, [(0, 18)], ["10", "9"], True),
        (3, [(0, 18)], ["10", "9"], False),
        (5, [(4, 6), (9, 14)], ["2"], True),
    ]


def test_oversized_benchmark_scans_corpus_once_without_checkpointing_it(
    spark, small_tables, monkeypatch
):
    tables = [
        queries.read_table(spark, small_tables, name)
        for name in ("documents", "benchmark")
    ]
    columns = ("doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    expected = collect_tuples(find_contamination(*tables), *columns)
    (size_bytes,) = (
        decontamination._build_benchmark_windows(tables[1], 13)
        .selectExpr("sum(octet_length(window) + 40)")
        .first()
    )
    scan_spy = Mock(wraps=decontamination.scan)
    checkpoint_spy = Mock(wraps=decontamination.checkpointed)
    monkeypatch.setattr(decontamination, "scan", scan_spy)
    monkeypatch.setattr(decontamination, "checkpointed", checkpoint_spy)
    assert (
        collect_tuples(
            find_contamination(*tables, max_broadcast_bytes=size_bytes // 10), *columns
        )
        == expected
    )
    assert ["digest" in call.args[0].columns for call in scan_spy.call_args_list] == [
        False,
        True,
    ]
    assert not any(
        "text" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )


def test_removes_only_contaminated_spans_or_documents(spark):
    df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "É, What is 2+2? Four. (what IS 2 + 2)")]
    ).selectExpr("*", "7 AS n_hit")
    benchmark_df = make_benchmark_df(spark, "what is 2 + 2")
    clean_rows = collect_tuples(df.filter("doc_id IS DISTINCT FROM 1"))
    assert collect_tuples(remove_documents(df, benchmark_df)) == clean_rows
    result_rows = collect_tuples(remove_spans(df, benchmark_df))
    assert [row for row in result_rows if row not in clean_rows] == [
        (1, "É, ? Four. ()", None, 7)
    ]
    assert len(result_rows) == len(clean_rows) + 1


def test_empty_inputs_return_no_hits(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), make_benchmark_df(spark)
    )
    assert collect_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, "words")
    ).isEmpty()
