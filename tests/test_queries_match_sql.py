"""Compare every query that has a SQL equivalent with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from tillworks import plans
from tillworks.plans import streams, streams_sql


def streamed_documents(spark, folder):
    documents_df = streams.recommend_stream(spark, folder)
    assert documents_df.filter("created_at IS NULL").isEmpty()
    return documents_df.drop("created_at")


QUERY_SQL_PAIRS = {
    "recommend_stream": (streamed_documents, streams_sql.STREAMED_DOCUMENTS)
} | {
    name: (query, getattr(import_module(module), name.upper()))
    for name, query in plans.get_query_catalog().items()
    if find_spec(module := f"{query.__module__}_sql")
    and hasattr(import_module(module), name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(name, folder):
        query, sql = QUERY_SQL_PAIRS[name]
        assert_matches_sql(query(spark, folder), folder, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_query(comparisons, name, tables):
    comparisons[name, tables].result()
