"""From raw documents to token ids for training: language, quality, near duplicates, benchmarks, BPE.

Each stage takes a SparkSession, the previous stage's output and the input table directory, and computes
any corpus statistics from those documents only. Every stage but the last is a row filter that passes all
columns through unchanged, regardless of their names. Empty input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import bpe, decontamination, jaccard, language
from tillworks.llm.queries import read_table, load_default_vocabulary, with_quality
from tillworks.llm.tasks import with_row_struct, checkpointed
from tillworks.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is uncertain, including those with null text or no letters.

    If no document has a `lang` label to train on, return the input unchanged.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    return (
        language.identify_language(with_row_struct(docs, "text"), model)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and abusive documents by resampling towards the positive examples in `labels`."""
    return (
        with_quality(with_row_struct(docs, "doc_id", "text"), sf_dir)
        .filter("keep")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near-duplicate documents, also removing duplicate rows."""
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    return decontamination.remove_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and BPE token `ids` for each document. Null text yields no tokens."""
    vocabulary = load_default_vocabulary()
    encoded_df = bpe.encode(docs, vocabulary, bpe.build_lexicon(docs, vocabulary))
    return encoded_df.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified),
    ("quality", keep_well_written),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
