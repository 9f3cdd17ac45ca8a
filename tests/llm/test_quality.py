import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples
from tillworks.llm import quality, queries

LABEL_SCHEMA = "doc_id long, good boolean"


def test_classifies_held_out_documents_by_quality(spark, small_tables):
    train_labels_df = queries.quality_labels(spark, small_tables).filter(
        "doc_id % 3 != 0"
    )
    predictions_df = quality.classify(
        queries.read_table(spark, small_tables, "documents"), train_labels_df
    )
    held_out_df = predictions_df.join(
        queries.read_table(spark, small_tables, "labels").filter("doc_id % 3 = 0"),
        "doc_id",
    )
    selection_rates = dict(
        collect_tuples(held_out_df.groupBy("quality").agg(F.expr("avg(int(selected))")))
    )
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.15


def test_resample_selects_top_k_and_follows_importance_weights(spark):
    corpus_df = spark.range(20_000, numPartitions=3).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'fine', 'POOR!') AS text"
    )
    model = quality.fit(corpus_df, F.expr("doc_id % 2 = 0 OR doc_id % 3 != 0"))
    rows = (
        quality.resample(corpus_df, model, k=1_000)
        .select("doc_id", "log_weight", "sample_key", "selected")
        .collect()
    )
    ranked = sorted(rows, key=lambda row: -row.sample_key)
    assert [row.selected for row in ranked] == [True] * 1_000 + [False] * 19_000

    # Each text has three n-grams. The text 'fine' makes up 50% of the corpus and 60% of the target set.
    fine_log_weight, poor_log_weight = (
        next(row.log_weight for row in rows if row.doc_id == doc_id)
        for doc_id in (0, 1)
    )
    assert (fine_log_weight, poor_log_weight) == pytest.approx(
        (3 * math.log(0.6 / 0.5), 3 * math.log(0.4 / 0.5)), abs=0.01
    )
    fine_fraction = np.mean([row.doc_id % 2 == 0 for row in ranked[:1_000]])
    assert fine_fraction == pytest.approx(
        1 / (1 + math.exp(poor_log_weight - fine_log_weight)), abs=0.045
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (
            i,
            (
                generate_text(i, 80)
                if i % 4
                else generate_text(i, 80).upper().replace(" ", "!! ")
            ),
        )
        for i in range(80)
    ]
    labels = [(i, i % 4 > 0) for i in range(60)] + [
        (None, True),
        (61, None),
        (0, True),
        (999, False),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS[:-1]).selectExpr(
        "*", "'mine' AS selected", "'mine' AS good"
    )
    predictions_df = quality.classify(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert collect_tuples(predictions_df.filter("NOT selected"), "doc_id", "good") == [
        (i, "mine") for i in range(0, 80, 4)
    ]
    assert collect_tuples(predictions_df.filter("log_weight = 0"), "doc_id") == [
        (-3,),
        (-2,),
        (-1,),
    ]


def test_wording_filter_rejects_held_out_toxic_documents(spark, large_tables):
    train_labels_df = queries.wording_labels(spark, large_tables).filter(
        "doc_id % 3 != 0"
    )
    predictions_df = quality.classify(
        queries.read_table(spark, large_tables, "documents"),
        train_labels_df,
        quality.WORDING_OPTIONS,
    )
    held_out_df = predictions_df.join(
        queries.read_table(spark, large_tables, "labels").filter("doc_id % 3 = 0"),
        "doc_id",
    )
    selection_rates = dict(
        collect_tuples(
            held_out_df.filter("quality = 1")
            .groupBy("toxic")
            .agg(F.expr("avg(int(selected))"))
        )
    )
    assert selection_rates[0] > 0.99 and selection_rates[1] < 0.25


def test_wording_filter_keeps_clean_documents_when_toxic_labels_are_sparse(
    spark, small_tables
):
    train_labels_df = queries.wording_labels(spark, small_tables).filter(
        "doc_id % 3 != 0"
    )
    predictions_df = quality.classify(
        queries.read_table(spark, small_tables, "documents"),
        train_labels_df,
        quality.WORDING_OPTIONS,
    )
    clean_labels_df = queries.read_table(spark, small_tables, "labels").filter(
        "doc_id % 3 = 0 AND quality = 1 AND toxic = 0"
    )
    assert (
        predictions_df.join(clean_labels_df, "doc_id")
        .agg(F.expr("avg(int(selected))"))
        .first()[0]
        > 0.98
    )


def test_rejects_unseen_toxic_inflections_but_keeps_duplicates_and_long_documents(
    spark,
):
    # "Grumbol" is an insult made up for this test. Every document inflects it differently.
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 40)} Grumbol{seed}, {generate_text(-seed, 40)} GRUMBOL{seed}s!"

    rows = [
        (i, generate_text(i, 80) if i % 5 else generate_toxic_text(i))
        for i in range(200)
    ]
    non_toxic_rows = [
        (1_000 + i, "words that only these copies hold") for i in range(300)
    ] + [(999, generate_text(999, 50_000))]
    labels_df = spark.createDataFrame(
        [(i, i % 5 > 0) for i in range(150)] + [(None, False), (151, None)],
        LABEL_SCHEMA,
    )
    predictions_df = quality.classify(
        documents(spark, rows + non_toxic_rows + EDGE_CASE_ROWS),
        labels_df,
        quality.WORDING_OPTIONS,
    )
    assert collect_tuples(predictions_df.filter("NOT selected"), "doc_id") == [
        (i,) for i in range(0, 200, 5)
    ]


@pytest.mark.parametrize(
    "options",
    [quality.STYLE_OPTIONS, quality.WORDING_OPTIONS],
    ids=["style", "wording"],
)
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_selects_all_documents_when_labels_are_empty(spark, rows, options):
    predictions_df = quality.classify(
        documents(spark, rows), spark.createDataFrame([], LABEL_SCHEMA), options
    )
    assert collect_tuples(predictions_df, "log_weight", "selected") == [
        (0, True)
    ] * len(rows)


def test_importance_weights_match_reference_likelihood_ratios(spark):
    options = quality.STYLE_OPTIONS
    texts = [generate_text(i, i % 30, "aa" if i % 3 else "bb") for i in range(90)]
    features = [
        options.ngrams.of(pa.array([text]))[0].ravel().tolist() for text in texts
    ]
    raw_counts, target_counts = (
        Counter(feature for doc_features in subset for feature in doc_features)
        for subset in (features, features[:40])
    )
    scale = target_counts.total() / raw_counts.total()
    smoothing = options.smoothing
    ratios = {
        feature: (target_counts[feature] + smoothing)
        / (raw_counts[feature] * scale + smoothing)
        for feature in raw_counts
    }
    docs_df = documents(spark, list(enumerate(texts)))
    weights = collect_tuples(
        quality.add_importance_weights(
            docs_df, quality.fit(docs_df, F.col("doc_id") < 40, options)
        ),
        "doc_id",
        "log_weight",
    )
    expected = [
        sum(math.log(ratios[feature]) for feature in doc_features)
        for doc_features in features
    ]
    assert [weight for _, weight in weights] == pytest.approx(expected, abs=1e-3)
