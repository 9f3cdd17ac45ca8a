"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", EACL 2017. It is trained
on the full texts of a bounded sample of labelled documents. Tasks run SGD on partitions of that sample from
the same initialization, and their parameters are averaged (Zinkevich et al., "Parallelized Stochastic
Gradient Descent", NIPS 2010). Inference runs on the full text of every document without a shuffle.

A softmax can only predict languages seen in training, so a text is also rejected if its familiarity, the
fraction of its subwords that are common in any known language, is too low. The threshold is calibrated on
held-out documents. Each is scored twice: as a known language, and with the subwords unique to its own
language excluded, to simulate an unknown one.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    row_sums,
    count_by_key,
)
from tillworks.llm.tasks import annotate, checkpointed, map_groups, scan, whole_text
from tillworks.operators.relational import repartition_for_parallelism, top_k_per_group

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_BUCKETS = (1 << _BUCKET_BITS) + 1
_MULTIPLIER = np.uint32(0x9E3779B1)
# All letters are in the first four Unicode planes. Combining marks are remapped above this limit.
_LETTER_LIMIT = 0x40000

_CALIBRATION_MODULUS = 4
# A language's familiar subwords are those with the highest document frequency, up to this cumulative fraction.
_FAMILIAR_COVERAGE = 0.95
# Pseudocount of familiar subwords added to every text, so that a few words aren't enough to reject it.
_FAMILIARITY_SMOOTHING = 20
# Maximum fraction of held-out documents that the familiarity threshold may reject.
_MAX_FALSE_REJECTIONS = 0.002
_NO_LANGUAGE, _SEVERAL_LANGUAGES = -1, -2


@dataclass(frozen=True)
class LanguageOptions:
    """Training options. The first two limit the size of the labelled sample."""

    documents_per_language: int = 1_000
    max_documents: int = 50_000
    dimensions: int = 16
    epochs: int = 1
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.5
    seed: int = 0
    # Each text is split into training examples, cycling through these lengths.
    example_lengths: tuple[int, ...] = (16, 24, 32, 48, 64, 96, 128, 256)
    # Target number of characters per SGD task.
    part_characters: int = 2_000_000


@dataclass(frozen=True)
class Subwords:
    """Texts encoded as lowercase code points, with 0 as padding around each text and for word separators."""

    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> Subwords:
        code_points = np.frombuffer(
            f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        return cls(
            alphabet.take(code_points, mode="clip"),
            lengths_to_offsets([len(text) + 2 for text in texts]),
        )

    def letter_counts(self) -> np.ndarray:
        return row_sums(
            (self.letters > 0) & (self.letters < _LETTER_LIMIT), self.bounds
        )

    def longest(self) -> np.ndarray:
        """Return the `buckets` for the maximum subword length."""
        *_, buckets = self.buckets()
        return buckets

    def buckets(self) -> Iterator[np.ndarray]:
        """For each subword length, yield the hash bucket of the subword starting at each position, or 0 if none.

        A subword may include its word's leading and trailing boundary, but never spans two words.
        """
        size = len(self.letters)
        padded = np.pad(self.letters, (0, _MAX_SUBWORD_LENGTH))
        in_word = padded > 0
        hashes = np.ones(size, np.uint32)
        valid = in_word[:size]
        for offset in range(_MAX_SUBWORD_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ padded[offset : offset + size]
            ) * _MULTIPLIER
            if offset == 1:
                valid = in_word[:size] | in_word[1 : size + 1]
            elif offset > 1:
                valid = valid & in_word[offset - 1 : offset - 1 + size]
            yield (((hashes >> (32 - _BUCKET_BITS)) + 1) * valid).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on the number of languages, not on the corpus size."""

    languages: tuple[str, ...]
    alphabet: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    # Maps each bucket to the only language it is familiar in, or to `_NO_LANGUAGE` or `_SEVERAL_LANGUAGES`.
    familiar_in: np.ndarray
    min_familiarity: float = 0.0
    # Logits are multiplied by `sharpness * letters ** length_power`, because averaging discards
    # the text length and with it the amount of evidence.
    sharpness: float = 1.0
    length_power: float = 0.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's uncalibrated per-language logits, letter count and familiarity."""
        subwords = Subwords.of(texts.to_pylist(), self.alphabet)
        starts = subwords.bounds[:-1]
        sums = np.zeros((len(self.embeddings), len(texts)))
        counts = np.zeros(len(texts))
        for buckets in subwords.buckets():
            counts += row_sums(buckets > 0, subwords.bounds)
            for total, dimension in zip(sums, self.embeddings):
                total += np.add.reduceat(dimension[buckets], starts)
        familiarity = _familiarity_score(
            self.familiar_in[buckets] != _NO_LANGUAGE, buckets, subwords.bounds
        )
        return (
            (sums / np.maximum(counts, 1)).T @ self.weights,
            subwords.letter_counts(),
            familiarity,
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its calibrated probability, and the text's familiarity."""
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        logits, letter_counts, familiarity = self.measure(texts)
        probabilities = _calibrated_probabilities(
            logits, letter_counts, self.sharpness, self.length_power
        )
        label_indices = np.where(
            letter_counts > 0, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return labels, probabilities.max(axis=1) * (letter_counts > 0), familiarity


def fit(
    labelled: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageModel:
    """Train on the `text` and `lang` of a sample stratified by language and selected by `doc_id` hash.

    A quarter of the sample is held out to calibrate the probabilities and the rejection threshold. Rows
    missing an id, language or text are dropped before sampling, and the sample is deduplicated by id and
    language. If no rows remain, the model has no languages.
    """
    sample = _sample_labelled_documents(labelled, options)
    alphabet = _build_alphabet()
    train_df = sample.filter("NOT calibrates")
    languages, total_chars = train_df.agg(
        F.sort_array(F.collect_set("lang")), F.sum(F.length("text"))
    ).first()
    target = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    train_df, holdout_df = (
        df.select(target.alias("target"), "text")
        for df in (train_df, sample.filter("calibrates"))
    )
    num_partitions = max(math.ceil((total_chars or 0) / options.part_characters), 1)
    embeddings, weights = _train_with_parameter_averaging(
        train_df, len(languages), num_partitions, alphabet, options
    )
    # Projecting the embeddings onto the span of the weights preserves the logits and may need fewer dimensions.
    basis, weights = np.linalg.qr(weights)
    reduced_embeddings = np.ascontiguousarray((embeddings @ basis).T)
    model = LanguageModel(
        tuple(languages),
        alphabet,
        reduced_embeddings,
        weights,
        _find_familiar_subwords(train_df, alphabet),
    )
    return _calibrate(model, holdout_df.filter("target >= 0"))


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, `familiarity` and `rejected`, computed from `text` only.

    A document is rejected unless its score exceeds `min_confidence` and its familiarity meets the model's
    threshold. A text that is null or has no letters is labelled `und` with score 0, as is every text if the
    model has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates are kept. Existing columns with these four names are overwritten; all others are preserved.
    """
    predictions = annotate(
        documents,
        [whole_text()],
        model.predict,
        "lang_pred string, score double, familiarity double",
    )
    is_unknown_language = F.col("familiarity") < model.min_familiarity
    return predictions.withColumn(
        "rejected", (F.col("score") <= min_confidence) | is_unknown_language
    )


def _sample_labelled_documents(
    labelled: DataFrame, options: LanguageOptions
) -> DataFrame:
    valid_df = (
        labelled.select("doc_id", F.col("lang").cast("string"), "text")
        .dropna()
        .filter("text != ''")
    )
    hashed_ids = valid_df.selectExpr(
        "doc_id", "lang", f"xxhash64(doc_id, {options.seed}) / pow(2, 64) + 0.5 AS lot"
    )
    # One task ranks each language, so prefilter to the lowest hashes, about twice the requested sample size.
    language_counts = checkpointed(hashed_ids.groupBy("lang").count(), "language-sizes")
    candidates = hashed_ids.join(language_counts, "lang").filter(
        F.expr("lot * count") < 2 * options.documents_per_language + 100
    )
    sampled_ids = (
        top_k_per_group(
            candidates,
            ["lang"],
            options.documents_per_language,
            [F.col("lot"), F.col("doc_id")],
            "draw",
        )
        .orderBy("draw", "lang")
        .limit(options.max_documents)
    )
    sample = (
        valid_df.join(F.broadcast(sampled_ids), ["doc_id", "lang"])
        .groupBy("doc_id", "lang")
        .agg(F.min(whole_text()).alias("text"), F.min("draw").alias("draw"))
        .withColumn("calibrates", F.col("draw") % _CALIBRATION_MODULUS == 0)
    )
    return checkpointed(sample, "language-sample")


def _train_with_parameter_averaging(
    train_df: DataFrame,
    classes: int,
    num_partitions: int,
    alphabet: np.ndarray,
    options: LanguageOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embeddings and softmax weights averaged over partitions. Tasks emit only nonzero parameters."""
    partitioned_df = repartition_for_parallelism(
        train_df.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(num_partitions))),
        "part",
    )
    sparse_parameters = map_groups(
        partitioned_df,
        ["part"],
        partial(_run_sgd, classes, alphabet, options),
        "parameter long, value float",
    )
    sums = sparse_parameters.groupBy("parameter").agg(F.sum("value")).toArrow()
    parameters = np.zeros((_BUCKETS + classes, options.dimensions), np.float32)
    parameters.flat[sums.column(0).to_numpy()] = (
        sums.column(1).to_numpy() / num_partitions
    )
    return parameters[:_BUCKETS], parameters[_BUCKETS:].T


def _run_sgd(
    classes: int, alphabet: np.ndarray, options: LanguageOptions, part: pa.Table
) -> Sequence:
    """Run stochastic gradient descent on all examples in a partition, decaying the learning rate linearly to 0.

    Embeddings are initialized to 0, so unseen subwords don't bias the prediction towards any language.
    """
    rng = np.random.default_rng(options.seed)
    embeddings = np.zeros((_BUCKETS, options.dimensions), np.float32)
    weights = rng.standard_normal((options.dimensions, classes), np.float32)
    texts = (
        raw.decode(errors="replace")
        for raw in part["text"].cast(pa.binary()).to_pylist()
    )
    examples = list(
        _iter_examples(
            sorted(zip(texts, part["target"].to_pylist())), options.example_lengths
        )
    )
    epochs = max(
        options.epochs,
        math.ceil(options.min_steps * options.batch_size / len(examples)),
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for start in range(0, len(order), options.batch_size):
        batch, targets = zip(
            *(examples[i] for i in order[start : start + options.batch_size])
        )
        rate = options.learning_rate * (1 - start / len(order))
        gradient_step(embeddings, weights, Subwords.of(batch, alphabet), targets, rate)
    parameters = np.vstack([embeddings, weights.T]).ravel()
    return np.flatnonzero(parameters), parameters[parameters != 0]


def gradient_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    batch: Subwords,
    targets: Sequence[int],
    rate: float,
) -> None:
    """Apply one SGD update in place, using the batch's summed cross-entropy for embeddings and its mean for weights."""
    buckets, frequencies = _subword_frequencies(batch)
    hidden = frequencies @ embeddings[buckets]
    errors = _softmax(hidden @ weights)
    errors[np.arange(len(targets)), targets] -= 1
    errors *= rate
    embeddings[buckets] -= frequencies.T @ (errors @ weights.T)
    weights -= hidden.T @ errors / len(targets)


def _iter_examples(
    documents: Sequence[tuple[str, int]], lengths: Sequence[int]
) -> Iterator[tuple[str, int]]:
    length_cycle = cycle(lengths)
    for text, target in documents:
        start = 0
        while start < len(text):
            stop = start + next(length_cycle)
            yield text[start:stop], target
            start = stop


def _find_familiar_subwords(train_df: DataFrame, alphabet: np.ndarray) -> np.ndarray:
    """Compute `LanguageModel.familiar_in`. Subwords are counted once per document so long texts don't dominate."""

    def count_document_frequencies(targets: pa.Array, texts: pa.Array) -> Sequence:
        subwords = Subwords.of(texts.to_pylist(), alphabet)
        row_indices = parent_row_indices(subwords.bounds)
        buckets = subwords.longest()
        unique_positions, _ = count_by_key(row_indices * _BUCKETS + buckets)
        unique_positions = unique_positions[buckets[unique_positions] > 0]
        languages = targets.to_numpy().astype(np.int64)[row_indices[unique_positions]]
        first_indices, counts = count_by_key(
            languages * _BUCKETS + buckets[unique_positions]
        )
        return (
            languages[first_indices],
            buckets[unique_positions[first_indices]],
            counts,
        )

    cumulative_fraction_expr = "sum(count) OVER (PARTITION BY target ORDER BY count) / sum(count) OVER (PARTITION BY target)"
    familiar_buckets = (
        scan(train_df, count_document_frequencies, "target int, bucket int, count long")
        .groupBy("target", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("as_rare", F.expr(cumulative_fraction_expr))
        .filter(F.col("as_rare") > 1 - _FAMILIAR_COVERAGE)
        .groupBy("bucket")
        .agg(F.expr(f"if(count(*) = 1, min(target), {_SEVERAL_LANGUAGES})"))
        .toArrow()
    )
    familiar_in = np.full(_BUCKETS, _NO_LANGUAGE, np.int32)
    familiar_in[familiar_buckets.column(0).to_numpy()] = familiar_buckets.column(
        1
    ).to_numpy()
    return familiar_in


def _familiarity_score(
    is_familiar: np.ndarray, buckets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return (row_sums(is_familiar, bounds) + _FAMILIARITY_SMOOTHING) / (
        row_sums(buckets > 0, bounds) + _FAMILIARITY_SMOOTHING
    )


def _subword_frequencies(subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their relative frequencies in each text."""
    num_texts = len(subwords.bounds) - 1
    occurrences = np.concatenate(list(subwords.buckets()))
    row_indices = np.tile(parent_row_indices(subwords.bounds), _MAX_SUBWORD_LENGTH)[
        occurrences > 0
    ]
    buckets, column_indices = np.unique(
        occurrences[occurrences > 0], return_inverse=True
    )
    counts = np.bincount(
        row_indices * len(buckets) + column_indices, minlength=num_texts * len(buckets)
    )
    counts = counts.reshape(num_texts, len(buckets)).astype(np.float32)
    return buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    """Calibrate the model on the full texts of held-out documents.

    The logit scaling minimizes cross-entropy, and the familiarity threshold separates known from unknown languages.
    """
    classes = len(model.languages)

    def score_batch(targets: pa.Array, texts: pa.Array) -> Sequence:
        logits, letter_counts, familiarity = model.measure(texts)
        subwords = Subwords.of(texts.to_pylist(), model.alphabet)
        buckets = subwords.longest()
        bucket_languages = model.familiar_in[buckets]
        true_languages = targets.to_numpy()[parent_row_indices(subwords.bounds)]
        familiarity_if_unknown = _familiarity_score(
            (bucket_languages != _NO_LANGUAGE) & (bucket_languages != true_languages),
            buckets,
            subwords.bounds,
        )
        return (
            targets,
            to_list_array(logits.ravel(), classes * np.arange(len(texts) + 1)),
            letter_counts,
            familiarity,
            familiarity_if_unknown,
        )

    schema = "target int, logits array<double>, letters long, familiarity double, as_stranger double"
    rows = scan(holdout_df, score_batch, schema).filter("letters > 0").collect()
    if not rows:
        return model
    logits = np.array([row.logits for row in rows])
    letter_counts = np.array([row.letters for row in rows])
    # Label smoothing keeps the scale finite when no held-out document is misclassified.
    smoothing = 1 / (len(rows) + 2)
    one_hot = np.eye(classes)[[row.target for row in rows]]
    targets = one_hot * (1 - smoothing) + smoothing / classes

    def cross_entropy(scaling: tuple[float, float]) -> float:
        return -np.sum(
            targets
            * np.log(
                np.maximum(
                    _calibrated_probabilities(logits, letter_counts, *scaling), 1e-300
                )
            )
        )

    scaling_grid = [
        (sharpness, power)
        for sharpness in np.geomspace(0.01, 10, 61)
        for power in (0, 0.25, 0.5)
    ]
    sharpness, length_power = min(scaling_grid, key=cross_entropy)
    known_scores, unknown_scores = np.array(
        [(row.familiarity, row.as_stranger) for row in rows]
    ).T
    threshold = min(
        (np.median(known_scores) + np.median(unknown_scores)) / 2,
        np.quantile(known_scores, _MAX_FALSE_REJECTIONS),
    )
    return replace(
        model,
        min_familiarity=float(threshold),
        sharpness=float(sharpness),
        length_power=length_power,
    )


def _calibrated_probabilities(
    logits: np.ndarray, letter_counts: np.ndarray, sharpness: float, length_power: float
) -> np.ndarray:
    return _softmax(logits * sharpness * letter_counts[:, None] ** length_power)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_alphabet() -> np.ndarray:
    """Build a code point lookup table: letters are lowercased, marks are offset by `_LETTER_LIMIT`, the rest are 0."""
    alphabet = np.zeros(_LETTER_LIMIT, np.uint32)
    for code_point, character in enumerate(map(chr, range(_LETTER_LIMIT))):
        if character.isalpha():
            alphabet[code_point] = ord(character.lower()[0])
        elif unicodedata.category(character).startswith("M"):
            alphabet[code_point] = _LETTER_LIMIT + code_point
    return alphabet
