import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows
from tillworks.llm import queries, queries_sql
from tillworks.llm.cursors import PostingCursor, top_k_documents
from tillworks.llm.search import SearchOptions, build_index, search

ITEM_SCHEMA = "item_id string, text string"


def make_cursor(impacts, weight=1):
    doc_ids, values = np.array(sorted(impacts.items())).T.copy()
    return PostingCursor(doc_ids.data, values.data, max(impacts.values()), weight)


def tokenize_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_ranking(rows, items, k):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text, *_ in rows
        if (counts := Counter(tokenize_terms(text)))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_term(term, counts):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 75 + 25 * counts.total() * num_docs // total_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))

    for item_id, text in set(items):
        scores = [
            (doc_id, sum(score_term(term, counts) for term in tokenize_terms(text)))
            for doc_id, counts in doc_term_counts
        ]
        scores.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        yield from (
            (item_id, rank, *row) for rank, row in enumerate(scores[:k], 1) if row[1]
        )


@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 29), st.integers(0, 4), min_size=1),
            st.integers(1, 3),
        )
    ),
    st.integers(1, 6),
    st.integers(0, 12),
)
def test_top_k_matches_brute_force_for_any_short_list_threshold(
    posting_lists, k, short_list_threshold
):
    scores = [
        (
            sum(weight * impacts.get(doc_id, 0) for impacts, weight in posting_lists),
            -doc_id,
        )
        for doc_id in range(30)
    ]
    actual = top_k_documents(
        [make_cursor(*posting_list) for posting_list in posting_lists],
        30,
        k,
        short_list_threshold,
    )
    assert sorted(actual) == sorted(
        (score, -negated_id) for score, negated_id in sorted(scores)[-k:] if score
    )


def test_top_k_skips_most_of_long_posting_list(monkeypatch):
    probed_ids = []
    original_score = PostingCursor.score
    monkeypatch.setattr(
        PostingCursor,
        "score",
        lambda cursor, doc_id: probed_ids.append(doc_id)
        or original_score(cursor, doc_id),
    )
    common_postings = {doc_id: 1 + doc_id % 7 for doc_id in range(10_000)}
    rare_postings = {doc_id: doc_id for doc_id in range(0, 10_000, 100)}
    actual = top_k_documents(
        [make_cursor(common_postings), make_cursor(rare_postings)], 10_000, 3, 1_000
    )
    assert (
        sorted(doc_id for _, doc_id in actual)
        == sorted(set(probed_ids))
        == [9_700, 9_800, 9_900]
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "small_tables"])
def test_ranking_matches_sql_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.benchmark_search(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_SEARCH,
    )


def test_sharded_search_matches_reference_on_ties_and_edge_cases(spark):
    rows = [
        *((900 - i, generate_text(i % 40, 5 + i % 40)) for i in range(120)),
        *EDGE_CASE_ROWS,
        (7, "ber1gen " * 90_000),
    ]
    items = [(str(i), generate_text(i, 6).upper()) for i in range(12)]
    items += [
        items[0],
        ("0", "kaki KAKI tuna"),
        (None, "ber1gen, 🙂"),
        ("null", None),
        ("unknown", "zzz ?"),
    ]
    index = build_index(
        documents(spark, rows).selectExpr("*", "1 AS term", "1 AS shard"),
        shard_postings=50,
    )
    queries_df = (
        spark.createDataFrame(items, ITEM_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "1 AS query", "1 AS terms")
    )
    assert_same_rows(
        search(index, queries_df, SearchOptions(k=4, block_terms=20)).collect(),
        reference_ranking(rows, items, 4),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [("q", "a")]), ([(1, "?")], [("q", "a")]), ([(1, "a")], [])],
)
def test_returns_no_results_without_documents_terms_or_queries(spark, rows, items):
    assert not search(
        build_index(documents(spark, rows)),
        spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1),
    ).collect()
