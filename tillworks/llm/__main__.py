"""Command-line entry point for the corpus jobs: `python -m tillworks.llm <job> INPUT OUTPUT`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import queries, warc
from tillworks.session import build_session

_REPORTS = {
    "language": queries.document_languages,
    "quality": queries.document_quality,
    "licenses": queries.document_licenses,
    "main-text": queries.page_texts,
    "near-duplicates": queries.duplicate_groups,
    "contamination": queries.benchmark_contamination,
    "probabilities": queries.document_probabilities,
    "token-counts": queries.document_tokens,
    "token-alignments": queries.token_alignments,
    "repeated-passages": queries.repeated_passages,
    "search": queries.benchmark_search,
}
_ARCHIVE_JOB = "warc-derivatives"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        "python -m tillworks.llm", description="Jobs that prepare text for training."
    )
    parser.add_argument("job", choices=[*_REPORTS, _ARCHIVE_JOB])
    parser.add_argument(
        "input", help=f"a folder of tables; for {_ARCHIVE_JOB}, of archives"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillworks {args.job}")
    if args.job == _ARCHIVE_JOB:
        warc.write_records(
            warc.derive_records(warc.read_records(spark, args.input)), args.output
        )
    else:
        _REPORTS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
