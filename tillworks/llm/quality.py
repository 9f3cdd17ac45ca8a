"""Select documents similar to a high-quality target set using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling", NeurIPS 2023.
The target text and the raw corpus are each modelled as a bag of hashed n-grams. A document's importance
weight is the ratio of its probabilities under the two models, and taking the top k by log weight plus
Gumbel noise gives a weighted sample without replacement. Texts are scanned three times and never shuffled.

The default options score writing style, which sums over every word. That sum masks a few toxic words in
otherwise good prose, so `WORDING_OPTIONS` resamples with models that differ only in the n-grams that are
underrepresented in the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import parent_row_indices, row_sums, run_offsets
from tillworks.llm.ngrams import STYLE_HASHER, WORDING_HASHER, NgramHasher
from tillworks.llm.tasks import (
    annotate,
    checkpointed,
    slice_batches,
    whole_text,
    with_small_batches,
)
from tillworks.operators.relational import running_total, with_range_buckets

# Log ratios are stored as integer multiples of this unit, so weights don't depend on summation order.
_UNIT = 2.0**-20
_STRATA_PER_FOLD = 8


@dataclass(frozen=True)
class QualityOptions:
    """Options for deriving the target set and the sample size from labels."""

    # Maximum size of the labelled sample, whose ids are broadcast.
    max_labels: int = 200_000
    # One in this many labelled documents is held out of the target and used to choose the sample size.
    hold_back_one_in: int = 4
    # Additive smoothing for each feature's target count, applied proportionally to the corpus counts.
    smoothing: float = 10.0
    # Cost of rejecting a good document, relative to keeping a poor one.
    cost_of_loss: float = 3.0
    seed: int = 0
    ngrams: NgramHasher = STYLE_HASHER
    # Count each n-gram once per document, and pool those not significantly underrepresented in the target.
    avoided_only: bool = False
    # Use the labelled sample as the raw corpus, so only features tied to negative labels are downweighted.
    within_labels: bool = False
    # Documents at or above this log weight always count towards the sample size, regardless of the labels.
    sure_log_weight: float = math.inf


STYLE_OPTIONS = QualityOptions()
WORDING_OPTIONS = QualityOptions(
    smoothing=0.5,
    ngrams=WORDING_HASHER,
    avoided_only=True,
    within_labels=True,
    sure_log_weight=0,
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to corpus probability for each hashed n-gram."""

    ngrams: NgramHasher
    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> Sequence:
        features, offsets = self.ngrams.of(texts)
        return [row_sums(self.log_ratios[features].sum(axis=0), offsets) * _UNIT]


def fit(
    documents: DataFrame, is_target: Column, options: QualityOptions = STYLE_OPTIONS
) -> ImportanceModel:
    """Fit a model from `text` n-gram counts in all rows and in `is_target` rows. With no target, weights are 1."""
    texts = documents.select(whole_text(), F.coalesce(is_target, F.lit(False)))
    counts = (
        with_small_batches(texts)
        .mapInArrow(
            partial(_count_ngrams, options), "feature long, raw long, target long"
        )
        .groupBy("feature")
        .agg(F.sum("raw"), F.sum("target"))
        .toArrow()
    )
    features, raw, target = (column.to_numpy() for column in counts.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    if options.avoided_only:
        # A single pooled ratio keeps the models normalised, so chance matches in a long text cancel out.
        is_pooled = ~_find_underrepresented_ngrams(raw, target, expected)
        target, expected = (
            np.where(is_pooled, counts[is_pooled].sum(), counts)
            for counts in (target, expected)
        )
    log_ratios = np.zeros(options.ngrams.buckets, np.int32)
    log_ratios[features] = np.rint(
        np.log((target + options.smoothing) / (expected + options.smoothing)) / _UNIT
    )
    return ImportanceModel(options.ngrams, log_ratios)


def add_importance_weights(
    documents: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Add `log_weight` (natural log) for `text`, and `sample_key`, which adds Gumbel noise hashed from `doc_id`."""
    weighted = annotate(
        documents, [whole_text()], model.log_weights, "log_weight double"
    )
    return weighted.withColumn("sample_key", _sample_key(seed))


def resample(
    documents: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Add importance weights and flag a weighted sample of `k` documents as `selected` (all, if there are fewer).

    Duplicate rows with the same id and text share a sample key and are selected together.
    """
    weighted = add_importance_weights(documents, model, seed)
    keys = checkpointed(weighted.select("sample_key"), "sample-keys")
    return weighted.withColumn("selected", _is_in_top_k(keys, k))


def classify(
    documents: DataFrame, labels: DataFrame, options: QualityOptions = STYLE_OPTIONS
) -> DataFrame:
    """Resample towards the documents marked good in `labels` (`doc_id`, `good`), estimating k from the labels.

    Adds or replaces `log_weight`, `sample_key` and `selected`, preserving all rows and other columns.
    Null or empty text has weight 1. Labels containing a null are ignored, and a document with multiple
    labels is good only if all of them say so. Unless the labels match both good and poor documents in
    the input, there is no basis for rejecting any, and all documents are selected.
    """
    return _selection(documents, labels, options).apply(documents)


def classify_jointly(
    documents: DataFrame, criteria: Mapping[str, tuple[DataFrame, QualityOptions]]
) -> DataFrame:
    """Like `classify`, but score several criteria in one Python step, so each task needs only one worker.

    Adds a struct of `log_weight`, `sample_key` and `selected` named after each criterion. The same three
    fields are also added as top-level columns, with the values of the last criterion.
    """
    selections = {
        name: _selection(documents, *criterion) for name, criterion in criteria.items()
    }
    models = [selection.model for selection in selections.values()]
    schema = ", ".join(f"{name} double" for name in selections)
    scored = annotate(
        documents,
        [whole_text()],
        lambda texts: [model.log_weights(texts)[0] for model in models],
        schema,
    )
    for name, selection in selections.items():
        scored = selection.mark(scored.withColumn("log_weight", F.col(name)))
        scored = scored.withColumn(
            name, F.struct("log_weight", "sample_key", "selected")
        )
    return scored


@dataclass(frozen=True)
class _Selection:
    model: ImportanceModel
    seed: int
    is_selected: Column

    def apply(self, documents: DataFrame) -> DataFrame:
        return self.mark(add_importance_weights(documents, self.model, self.seed))

    def mark(self, weighted: DataFrame) -> DataFrame:
        return weighted.withColumn("sample_key", _sample_key(self.seed)).withColumn(
            "selected", self.is_selected
        )


def _sample_key(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("noise"), F.lit(seed)), 12)
    return F.col("log_weight") - F.log(-F.log((bits + 0.5) / 2**52))


def _selection(
    documents: DataFrame, labels: DataFrame, options: QualityOptions
) -> _Selection:
    label_sample = F.broadcast(_sample_labels(labels, options))
    corpus = documents.select("doc_id", "text").join(label_sample, "doc_id", "left")
    if options.within_labels:
        corpus = corpus.filter("NOT held_back")
    model = fit(corpus, F.expr("good AND NOT held_back"), options)
    weighted = add_importance_weights(documents, model, options.seed)
    keys = checkpointed(
        weighted.select("doc_id", "log_weight", "sample_key"), "sample-keys"
    )
    k = _estimate_sample_size(keys.join(label_sample, "doc_id", "left"), options)
    return _Selection(model, options.seed, _is_in_top_k(keys, k))


def _sample_labels(labels: DataFrame, options: QualityOptions) -> DataFrame:
    id_hash = F.xxhash64("doc_id", F.lit(options.seed))
    label_sample = (
        labels.select("doc_id", F.col("good").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_and("good").alias("good"))
        .orderBy(id_hash, "doc_id")
        .limit(options.max_labels)
        .withColumn("held_back", F.pmod(id_hash, F.lit(options.hold_back_one_in)) == 0)
    )
    return checkpointed(label_sample, "label-sample")


def _estimate_sample_size(labelled_keys: DataFrame, options: QualityOptions) -> int:
    """Count the documents above the weight threshold that best separates poor from held-out good documents.

    Target documents' labels are ignored, because the model was trained on them and overestimates their
    weights. Weights are binned into geometrically widening strata, a few hundred at most.
    """
    strata = (
        labelled_keys.groupBy(
            F.floor(F.asinh("log_weight") * _STRATA_PER_FOLD).alias("stratum")
        )
        .agg(
            F.count("*"),
            F.expr("count_if(good AND held_back)"),
            F.expr("count_if(NOT good)"),
        )
        .collect()
    )
    stratum, n_docs, n_good, n_poor = (
        np.array(sorted(strata), np.int64).reshape(-1, 4).T
    )
    if not (n_good.any() and n_poor.any()):
        return int(n_docs.sum())
    rejection_costs = options.cost_of_loss * options.hold_back_one_in * n_good - n_poor
    can_reject = stratum + 1 <= math.asinh(options.sure_log_weight) * _STRATA_PER_FOLD
    cumulative_costs = np.concatenate([[0], np.cumsum(rejection_costs[can_reject])])
    # Ties resolve to the lowest threshold, which keeps the most documents.
    return int(n_docs[cumulative_costs.argmin() :].sum())


def _is_in_top_k(keys: DataFrame, k: int) -> Column:
    """Return a predicate for `sample_key` being at least the k-th largest key, ranking by range buckets."""
    if k <= 0:
        return F.lit(False)
    bucketed = with_range_buckets(
        keys.selectExpr("-sample_key AS descending"), "descending"
    )
    ranked = running_total(bucketed, "descending", "rank")
    threshold = ranked.filter(F.col("rank") >= k).agg(F.min("descending")).first()[0]
    return F.lit(True) if threshold is None else F.col("sample_key") >= -threshold


def _count_ngrams(
    options: QualityOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_buckets = options.ngrams.buckets
    raw, target = np.zeros((2, n_buckets), np.int64)
    for texts, is_target in slice_batches(batches):
        features, offsets = options.ngrams.of(texts)
        row_indices = np.broadcast_to(
            parent_row_indices(offsets), features.shape
        ).ravel()
        features = features.ravel()
        if options.avoided_only:
            pairs = np.sort(row_indices * n_buckets + features)
            row_indices, features = np.divmod(pairs[run_offsets(pairs)[:-1]], n_buckets)
        np.add.at(raw, features, 1)
        np.add.at(
            target, features[is_target.to_numpy(zero_copy_only=False)[row_indices]], 1
        )
    observed = np.flatnonzero(raw)
    yield pa.record_batch(
        {"feature": observed, "raw": raw[observed], "target": target[observed]}
    )


def _find_underrepresented_ngrams(
    raw: np.ndarray, target: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Flag n-grams whose target count is under half the expected count, where the deficit is significant.

    To correct for multiple testing, the binomial log-likelihood ratio must reach the log of the number of
    n-grams tested, which allows at most about one false positive.
    """

    def log_likelihood_term(observed: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / np.maximum(baseline, 1e-9))

    log_likelihood_ratio = log_likelihood_term(target, expected) + log_likelihood_term(
        raw - target, raw - expected
    )
    return (2 * target < expected) & (log_likelihood_ratio >= np.log1p(len(raw)))
