import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import settings
from tillworks.llm.tasks import WIDE_SLICE_SETTING

_BENCHMARK_TEXT = generate_text("item", 30)
_BENCHMARK = [
    (9, _BENCHMARK_TEXT),
    (10, _BENCHMARK_TEXT.upper()),
    (10, _BENCHMARK_TEXT.upper()),
    (2, "Two: wörds"),
    (3, None),
    (4, "?!"),
    (None, "an item without a name"),
]
_CONTAMINATION_TEXTS = [
    f"{generate_text(1, 20)} {_BENCHMARK_TEXT.replace(' ', ', ')}. {generate_text(2, 20)}",
    " ".join(_BENCHMARK_TEXT.split()[:12]),
    " ".join(_BENCHMARK_TEXT.split()[12:]) + " x" * 342,
    " ".join(_BENCHMARK_TEXT.split()[12:]) + " x" * 343,
    "ends with two",
    "wörds begin this one; TWO wörds, two WÖRDS, and an item without a name",
    "Under the MIT\nlicense; CC BY-NC-SA, under the mit licenses, Apache License, Version 2.0 under the",
    "MIT license, écc by nc",
]


@pytest.fixture
def narrow_slices(spark):
    """Simulate a large corpus: many slices and buckets, with most shared keys too rare per slice to be hot keys."""
    with settings(
        spark,
        {
            WIDE_SLICE_SETTING: "1500",
            "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
        },
    ):
        yield


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write tables with edge-case rows, injected passages, and column names that collide with the operators' own."""
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    df = (
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(_CONTAMINATION_TEXTS)])
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    conflicting_columns = (
        "score",
        "n_words",
        "labels",
        "ids",
        "row",
        "held_out",
        "digest",
        "item_ids",
        "notices",
    )
    df.filter("length(text) < 200000 OR text IS NULL").selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in conflicting_columns)
    ).orderBy("doc_id").write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(_BENCHMARK, "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir
