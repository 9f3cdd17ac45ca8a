"""Predefined corpus queries. Each takes a SparkSession and a folder of tables and returns a DataFrame.

The folder contains `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    alignment,
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    main_text,
    quality,
    search,
    substrings,
    suffix_tree,
)
from tillworks.llm.tasks import checkpointed
from tillworks.llm.token_bytes import ChunkTokenizer, load_tokenizer
from tillworks.llm.vocabulary import Vocabulary
from tillworks.session import configure_session

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# The three notice phrases that the licence report also counts separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return style labels for `quality.classify`. Well-written toxic documents are neither good nor poor (null)."""
    good_expr = "CASE WHEN quality = 0 THEN false WHEN quality = 1 AND toxic IS DISTINCT FROM 1 THEN true END"
    return read_table(spark, folder, "labels").selectExpr(
        "doc_id", f"{good_expr} AS good"
    )


def wording_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return labels that mark non-toxic documents as good, regardless of writing quality."""
    return read_table(spark, folder, "labels").selectExpr("doc_id", "toxic = 0 AS good")


def with_quality(documents: DataFrame, folder: str) -> DataFrame:
    """Resample by wording and by style, and set `keep` for documents selected in both samples.

    Wording adds `wording_log_weight` and `well_worded`. Style adds `log_weight`, `sample_key`, `selected`
    and `well_written` (equal to `selected`). Existing columns with these names are replaced.
    """
    spark = documents.sparkSession
    criteria = {
        "well_worded": (wording_labels(spark, folder), quality.WORDING_OPTIONS),
        "well_written": (quality_labels(spark, folder), quality.STYLE_OPTIONS),
    }
    selection_flags = {name: F.col(f"{name}.selected") for name in criteria}
    return (
        quality.classify_jointly(documents, criteria)
        .withColumns(
            {**selection_flags, "wording_log_weight": F.col("well_worded.log_weight")}
        )
        .withColumn("keep", F.expr("well_written AND well_worded"))
    )


def load_default_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the `TOKENIZER_FILE` vocabulary from `tokenizer_folder` (default: `$TOKENIZER_DIR`)."""
    return Vocabulary.load(_tokenizer_path(tokenizer_folder, TOKENIZER_FILE))


def load_default_tokenizers(
    tokenizer_folder: str | None = None,
) -> list[ChunkTokenizer]:
    """Load the `ALIGNED_TOKENIZER_FILES` from `tokenizer_folder` (default: `$TOKENIZER_DIR`)."""
    return [
        load_tokenizer(_tokenizer_path(tokenizer_folder, name))
        for name in ALIGNED_TOKENIZER_FILES
    ]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weights, targeting good documents, and whether resampling selects it."""
    return with_quality(read_table(spark, folder, "documents"), folder).select(
        "doc_id",
        "log_weight",
        "sample_key",
        "keep",
        "well_written",
        "well_worded",
        "wording_log_weight",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = language.identify_language(
        documents, language.fit(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licences and the word positions of its `BASE_PHRASES` matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return (
        licenses.scan_licenses(read_table(spark, folder, "documents"))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(flatten(base.labels))), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
            "allowed_use",
        )
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(
        documents, vocabulary, bpe.build_lexicon(documents, vocabulary)
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract(read_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, skipping pairs already known to be in the same component."""
    return jaccard.near_duplicates(
        read_table(spark, folder, "documents"), count_links=False
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability. A fifth of the documents are `held_out` from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=5)
    model = suffix_tree.train(documents.filter(~held_out))
    return suffix_tree.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and report how frequent its token links are in the corpus."""
    documents = read_table(spark, folder, "documents")
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = alignment.align(
        documents, *load_default_tokenizers(), [*count_cols, "links", "notation"]
    )
    digest_expr = "if(n_groups = 0, '', sha2(notation, 256)) AS groups_sha256"
    doc_links = checkpointed(
        aligned.selectExpr("doc_id", *count_cols, "links", digest_expr), "links"
    )
    scored = alignment.with_link_agreement(doc_links, alignment.count_links(doc_links))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in spans of 13 or more duplicated from earlier documents, and hash the rest."""
    deduplicated = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search.search(search.build_index(documents), benchmark)


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
