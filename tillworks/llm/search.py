"""Ranked lexical search: BM25 in integer arithmetic, over an inverted index that is sharded by document.

Each task indexes its input documents into shards of bounded size, so texts are never shuffled and no posting
list is longer than its shard. A search aggregates statistics across all shards, groups the posting lists needed
for each shard and query block, and evaluates the queries per group (see `cursors`). Only each shard's top k
results go on to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    run_offsets,
)
from tillworks.llm.cursors import PostingCursor, top_k_documents
from tillworks.llm.tasks import (
    annotate,
    checkpointed,
    map_groups,
    map_partitions,
    whole_text,
)
from tillworks.llm.words import ALPHANUMERIC, Words
from tillworks.operators.relational import (
    repartition_for_parallelism,
    fan_out_join,
    top_k_per_group,
)
from tillworks.session import get_parallelism

SHARD_POSTINGS = 1 << 20

# Each row is a posting list: the `docs` in a shard that contain a term, with term frequencies in `counts`.
# Each shard also has a null-term row listing all its documents, with their lengths in terms in `counts`.
# Values in `docs` are indices into that row's `doc_ids`.
INDEX_SCHEMA = "shard long, term string, n_docs int, docs array<int>, counts array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class SearchOptions:
    """Search options, with BM25's `k1` in tenths and `b` in percent. The last two only affect performance."""

    k: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    # A posting list is short if it contains at most this fraction of its shard's documents.
    short_share: float = 0.25
    # Target number of query terms that one task evaluates against one shard.
    block_terms: int = 100_000


def build_index(
    documents: DataFrame, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Index each document's full `text` into an `INDEX_SCHEMA` table that can be stored and searched repeatedly.

    A-Z are lower-cased, and terms are split on non-alphanumeric ASCII characters. Texts that are null or have
    no terms are skipped. Every other row is indexed as a document, including duplicates and rows with a null
    `doc_id`. Other columns are ignored, and an empty input produces an empty index.
    """
    rows = documents.select(
        F.monotonically_increasing_id(), F.col("doc_id").cast("long"), whole_text()
    )
    return checkpointed(
        map_partitions(
            rows, partial(_build_index_shards, shard_postings), INDEX_SCHEMA
        ),
        "search-index",
    )


def search(
    index: DataFrame, queries: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return the top `k` documents with a positive score (`rank`, `doc_id`, `score`) per query (`item_id`, `text`).

    Given N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm m = 100 - b + (b n N div L).
    Each occurrence of a term in the query adds its weight times 10^9 tf div (1000 tf + k1 m). Ties are broken
    by ascending `doc_id`, nulls last.

    Queries that are null or have no indexed terms return no rows. Queries are deduplicated on id and text,
    different texts with the same id are ranked separately, and ids may be null. Other columns are ignored.
    """
    postings = index.filter("term IS NOT NULL").drop("doc_ids")
    shards = index.filter("term IS NULL")
    total_terms_expr = "sum(aggregate(counts, 0L, (sum, count) -> sum + count))"
    n_shards, n_docs, n_terms = shards.selectExpr(
        "count(*)", "coalesce(sum(n_docs), 0)", total_terms_expr
    ).first()

    distinct_queries = queries.select("item_id", whole_text().alias("text")).distinct()
    tokenized = annotate(
        distinct_queries, [F.col("text")], _split_terms, "terms array<string>"
    )
    keyed_queries = checkpointed(
        tokenized.select(
            "item_id", "terms", F.monotonically_increasing_id().alias("query")
        ),
        "queries",
    )
    weighted_terms = checkpointed(
        _weight_query_terms(keyed_queries, postings, n_docs), "query-terms"
    )
    n_blocks = max(math.ceil(weighted_terms.count() / options.block_terms), 1)
    weighted_terms = weighted_terms.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(query), {n_blocks}))")
    )

    shard_blocks = shards.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    inputs = shard_blocks.unionByName(
        postings.join(weighted_terms.select("term", "block").distinct(), "term"),
        allowMissingColumns=True,
    )
    inputs = inputs.unionByName(
        _replicate_queries_to_shards(weighted_terms, shard_blocks, n_shards),
        allowMissingColumns=True,
    )
    search_fn = partial(_search_shard, options, n_docs, n_terms)
    hits = map_groups(
        repartition_for_parallelism(inputs, "shard", "block"),
        ["shard", "block"],
        search_fn,
        "query long, doc_id long, score long",
    )
    top_hits = top_k_per_group(
        hits,
        ["query"],
        options.k,
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        "rank",
    )
    return top_hits.join(keyed_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _split_terms(texts: pa.Array) -> Sequence:
    words = Words.split(texts, ALPHANUMERIC)
    return [to_list_array(words.strings(), words.bounds)]


def _weight_query_terms(
    queries: DataFrame, postings: DataFrame, n_docs: int
) -> DataFrame:
    """Compute `weight` per `query` and `term` as IDF times query term frequency, keeping positive weights only."""
    terms = (
        queries.select("query", F.explode("terms").alias("term"))
        .groupBy("query", "term")
        .count()
    )
    doc_frequencies = (
        postings.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    weight_expr = (
        f"count * floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1))) AS weight"
    )
    return (
        terms.join(doc_frequencies, "term")
        .selectExpr("query", "term", weight_expr)
        .filter("weight > 0")
    )


def _replicate_queries_to_shards(
    weighted_terms: DataFrame, shard_blocks: DataFrame, n_shards: int
) -> DataFrame:
    """Replicate each block's `query_terms` to every shard, salting the join key to spread the copying across tasks."""
    n_salts = max(min(get_parallelism(weighted_terms.sparkSession), n_shards), 1)
    query_blocks = weighted_terms.groupBy("block").agg(
        F.expr("sort_array(collect_list((query, term, weight))) AS query_terms")
    )
    salted_queries = query_blocks.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS lane"
    )
    salted_shards = shard_blocks.selectExpr(
        "shard", "block", f"int(pmod(xxhash64(shard), {n_salts})) AS lane"
    )
    return fan_out_join(salted_shards, salted_queries, ["block", "lane"]).drop("lane")


class _ShardBuilder:
    """Buffers postings from the slices a task has read since it last emitted a shard."""

    def __init__(self, number: int) -> None:
        self.n_postings = 0
        self._number = number
        self._slices: list[tuple] = []

    def add(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        words = Words.split(texts, ALPHANUMERIC)
        terms = words.strings().dictionary_encode()
        lengths = words.counts[words.counts > 0]
        occurrences = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | parent_row_indices(lengths_to_offsets(lengths))
        )
        offsets = run_offsets(occurrences)
        postings = occurrences[offsets[:-1]]
        counts = np.diff(offsets).astype(np.int32)
        self._slices.append(
            (
                doc_ids.filter(words.counts > 0),
                lengths,
                terms.dictionary,
                postings,
                counts,
            )
        )
        self.n_postings += len(postings)

    def rows(self) -> Iterator[Sequence]:
        doc_ids, lengths, vocabularies, postings, counts = zip(*self._slices)
        all_ids = pa.concat_arrays(doc_ids)
        terms = pa.concat_arrays(vocabularies).dictionary_encode()
        id_order = pc.sort_indices(all_ids).to_numpy()
        doc_maps = np.split(np.argsort(id_order), np.cumsum(list(map(len, doc_ids))))
        term_maps = np.split(
            terms.indices.to_numpy().astype(np.int64),
            np.cumsum(list(map(len, vocabularies))),
        )
        slice_mappings = zip(term_maps, doc_maps, postings)
        keys = np.concatenate(
            [
                term_map[local_keys >> 32] << 32 | doc_map[local_keys & 0xFFFFFFFF]
                for term_map, doc_map, local_keys in slice_mappings
            ]
        )
        order = np.argsort(keys)
        keys = keys[order]
        vocab_size = len(terms.dictionary)
        doc_offsets = [0, len(all_ids)]
        term_offsets = run_offsets(keys >> 32)
        posting_cols = to_list_array(
            keys.astype(np.int32), term_offsets
        ), to_list_array(np.concatenate(counts)[order], term_offsets)
        yield np.full(vocab_size, self._number), terms.dictionary, np.diff(
            term_offsets
        ), *posting_cols, pa.nulls(vocab_size)
        doc_cols = to_list_array(
            np.concatenate(lengths)[id_order], doc_offsets
        ), to_list_array(all_ids.take(id_order), doc_offsets)
        yield [self._number], [None], [len(all_ids)], [None], *doc_cols


def _build_index_shards(
    shard_postings: int, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Sequence]:
    shard = None
    for row_numbers, doc_ids, texts in slices:
        shard = shard or _ShardBuilder(row_numbers[0].as_py())
        shard.add(doc_ids, texts)
        if shard.n_postings >= shard_postings:
            yield from shard.rows()
            shard = None
    if shard and shard.n_postings:
        yield from shard.rows()


def _search_shard(
    options: SearchOptions, n_docs: int, n_terms: int, work: pa.Table
) -> Sequence:
    documents = work.filter(work["doc_ids"].is_valid())
    postings = work.filter(work["term"].is_valid())
    # Use Python integers, because this product can overflow 64 bits.
    relative_lengths = [
        options.b_percent * length * n_docs // n_terms
        for length in documents["counts"][0].as_py()
    ]
    length_norms = options.k1_tenths * (
        100 - options.b_percent + np.array(relative_lengths, np.int64)
    )
    docs, counts = (
        pc.list_flatten(postings[name]).to_numpy().astype(np.int64)
        for name in ("docs", "counts")
    )
    impacts = 10**9 * counts // (1000 * counts + length_norms[docs])
    offsets = lengths_to_offsets(postings["n_docs"].to_numpy())
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    posting_lists = [
        (docs[start:end].data, impacts[start:end].data, max_impact)
        for start, end, max_impact in zip(offsets, offsets[1:], max_impacts)
    ]

    queries, terms, weights = (
        pc.list_flatten(work["query_terms"]).combine_chunks().flatten()
    )
    term_indices = pc.index_in(terms, postings["term"].combine_chunks())
    queries, weights, term_indices = (
        column.filter(term_indices.is_valid()).to_numpy()
        for column in (queries, weights, term_indices)
    )
    hits, query_offsets = [], run_offsets(queries)
    for start, end in zip(query_offsets, query_offsets[1:]):
        cursors = [
            PostingCursor(*posting_lists[idx], weight)
            for idx, weight in zip(term_indices[start:end], weights[start:end].tolist())
        ]
        top_hits = top_k_documents(
            cursors,
            len(length_norms),
            options.k,
            int(options.short_share * len(length_norms)),
        )
        hits += [(queries[start], doc, score) for score, doc in top_hits]
    queries, docs, scores = np.array(hits, np.int64).reshape(-1, 3).T
    return queries, documents["doc_ids"][0].values.take(docs), scores
