import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples
from tillworks.llm.tasks import checkpointed

CLEAN_DOCS = [
    (i, generate_text(i, 120, lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)
]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(-i - 1, 120).upper().replace(" ", "!! "), "aa")
    for i in range(10)
]
DUPLICATE_DOCS = [
    (200, *CLEAN_DOCS[0][1:]),
    (201, f"{CLEAN_DOCS[1][1]} gen", "bb"),
    CLEAN_DOCS[2],
]
QUESTION = generate_text("question", 20)
CONTAMINATED_DOC = (300, f"{generate_text(300, 100)} {QUESTION}", "aa")
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "rejected",
    "selected",
    "component_id",
    "contaminated",
    "ids",
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the benchmark, labels and an empty documents table as Parquet, and return their directory."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = [
        (doc_id, int(doc_id < 100), 0)
        for doc_id, *_ in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS
    ] + [(50, None, None)]
    for name, df in {
        "documents": documents(spark, []),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION), (None, None)], "item_id long, text string"
        ),
    }.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tables):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + [CONTAMINATED_DOC]
        + EDGE_CASE_ROWS
    )
    docs_df = documents(spark, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids_by_stage = {}
    for name, stage in filter_stages:
        unmatched_rows, docs_df = collect_tuples(docs_df), checkpointed(
            stage(spark, docs_df, tables), name
        )
        for row in collect_tuples(docs_df):
            unmatched_rows.remove(row)
        dropped_ids_by_stage[name] = [doc_id for doc_id, *_ in unmatched_rows]
    assert dropped_ids_by_stage == {
        "language_id": [-4, -3, -2, -1],
        "quality": [*range(100, 110), 2**63 - 1],
        "near_duplicates": [-5, 2, 200, 201],
        "decontamination": [300],
    }
    tokenized_df = tokenize(spark, docs_df, tables).filter(
        "n_tokens = size(ids) AND n_tokens > 0"
    )
    assert collect_tuples(tokenized_df, "doc_id") == collect_tuples(docs_df, "doc_id")


def test_stages_after_quality_handle_very_long_document(spark, tables):
    docs_df = documents(spark, EDGE_CASE_ROWS[-1:])
    for name, stage in corpus_pipeline.STAGES[2:]:
        docs_df = checkpointed(stage(spark, docs_df, tables), name)
    assert docs_df.first().n_tokens > 120_000


def test_pipeline_handles_empty_corpus(spark, tables):
    tokens_df = corpus_pipeline.run(spark, tables)
    assert tokens_df.columns == ["doc_id", "n_tokens", "ids"] and tokens_df.isEmpty()
