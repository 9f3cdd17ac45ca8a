import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import collect_tuples
from tillworks.llm import language, queries
from tillworks.llm.language import LanguageOptions

FAST_OPTIONS = LanguageOptions(min_steps=60)


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 20
    rows = [
        (i, generate_text(i, 5 + i, lang), lang) for i, lang in enumerate(languages)
    ]
    return language.fit(documents(spark, rows + EDGE_CASE_ROWS), FAST_OPTIONS)


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_tables):
    labeled_df = queries.read_table(spark, small_tables, "documents")
    predictions_df = (
        queries.document_languages(spark, small_tables)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    accuracy, confidence, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    ).first()
    assert (
        accuracy > 0.98 and abs(confidence - accuracy) < 0.02 and rejection_rate < 0.01
    )


def test_predicts_language_for_every_edge_case_row(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "日本語の文章です")]).withColumn(
        "score", F.lit("mine")
    )
    predictions_df = language.identify_language(docs_df, model)
    assert collect_tuples(
        predictions_df.filter("doc_id IS DISTINCT FROM 1"),
        "doc_id",
        "lang_pred",
        "rejected",
    ) == [
        (None, "aa", False),
        (-(2**63), "aa", False),
        (-5, "aa", False),
        (-5, "aa", False),
        *((doc_id, "und", True) for doc_id in range(-4, 0)),
        (2**63 - 1, "bb", False),
    ]
    assert collect_tuples(
        predictions_df.filter("rejected").selectExpr("doc_id", "round(score, 1)")
    )[-2:] == [(-1, 0), (1, 0.3)]


def test_fit_is_independent_of_row_order(spark):
    rows = [
        (i, generate_text(i, 30, lang), lang) for i, lang in enumerate(["aa", "bb"] * 8)
    ]
    options = LanguageOptions(documents_per_language=5, min_steps=10)
    first, second = (
        language.fit(documents(spark, ordered_rows), options)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        first.embeddings == second.embeddings
    ).all() and first.sharpness == second.sharpness


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = language.fit(documents(spark, []))
    assert collect_tuples(
        language.identify_language(documents(spark, [(1, "kaki")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert language.identify_language(documents(spark, []), model).isEmpty()


def test_fit_does_not_truncate_long_documents(spark):
    rows = [(1, "ka " * 2_000 + "xyz", "aa"), (2, "ber " * 1_500 + "qvj", "bb")]
    model = language.fit(documents(spark, rows), LanguageOptions(min_steps=5))
    for buckets in language.Subwords.of(["xyz", "qvj"], model.alphabet).buckets():
        assert model.embeddings[:, buckets[buckets > 0]].any(axis=0).all()


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_rejects_language_missing_from_training_data(spark, small_tables, unknown):
    docs_df = queries.read_table(spark, small_tables, "documents").withColumn(
        "is_known", F.col("lang") != unknown
    )
    model = language.fit(
        docs_df.filter("is_known AND doc_id % 2 = 0"),
        LanguageOptions(part_characters=250_000),
    )
    grouped_predictions = language.identify_language(
        docs_df.filter("doc_id % 2 = 1"), model
    ).groupBy("is_known")
    metrics_df = grouped_predictions.agg(
        F.expr("avg(int(if(is_known, lang = lang_pred AND NOT rejected, rejected)))")
    )
    (_, rejection_rate), (_, accuracy) = collect_tuples(metrics_df)
    assert rejection_rate > 0.9 and accuracy > 0.98


def reference_logits(embeddings, weights, text, alphabet):
    buckets = np.concatenate(list(language.Subwords.of([text], alphabet).buckets()))
    return (
        np.mean([embeddings[bucket] for bucket in buckets if bucket], axis=0) @ weights
    )


def test_logits_equal_mean_embedding_times_weights(model):
    texts = [generate_text(i, 9, lang) for i, lang in enumerate(SYLLABLES)]
    expected = [
        reference_logits(model.embeddings.T, model.weights, text, model.alphabet)
        for text in texts
    ]
    assert model.measure(pa.array(texts))[0] == pytest.approx(
        np.array(expected), rel=1e-4, abs=1e-5
    )


def test_gradient_step_matches_numerical_gradient(model):
    rng = np.random.default_rng(0)
    texts = ["kata ki", "schöber"]
    targets = (0, 2)
    embeddings = rng.normal(size=(len(model.familiar_in), 2))
    weights = rng.normal(size=(2, 3))

    def compute_loss(embeddings, weights):
        logits = [
            reference_logits(embeddings, weights, text, model.alphabet)
            for text in texts
        ]
        return sum(
            np.log(np.exp(doc_logits).sum()) - doc_logits[target]
            for doc_logits, target in zip(logits, targets)
        )

    updated_params = embeddings.copy(), weights.copy()
    language.gradient_step(
        *updated_params, language.Subwords.of(texts, model.alphabet), targets, rate=1.0
    )
    embedding_delta, weight_delta = (
        1e-6 * rng.normal(size=param.shape) for param in updated_params
    )
    predicted_change = ((embeddings - updated_params[0]) * embedding_delta).sum() + len(
        texts
    ) * ((weights - updated_params[1]) * weight_delta).sum()
    assert compute_loss(
        embeddings + embedding_delta, weights + weight_delta
    ) - compute_loss(embeddings, weights) == pytest.approx(predicted_change, 1e-3)
