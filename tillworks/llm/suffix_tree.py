"""Score documents with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia", Machine Learning 25, 1996. Each node is a
context of the most recent words, and its parent is the same context without the oldest word.

- A context is a candidate if it precedes at least two tokens, regardless of corpus size.
- It is retained if its next-word distribution diverges enough from its parent's, or if a descendant's does.
- Each node discounts one count per word and backs off to its parent. The root adds a pseudocount of 0.5 to
  every word and to one unknown word. A word seen only once after a context therefore needs no entry there.
- A token is scored in the state given by the longest retained suffix of the preceding words.

Only the frequent nodes are broadcast. The rare nodes, the vocabulary and the next words grow with the corpus
and stay in tables. A *branch* is the subtree rooted at a rare context with a frequent parent. Because it is
rare, it fits in a single task, which counts, smooths and prunes it. Its only external inputs are the
probabilities of its repeated words at that parent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    KeyIndex,
    argsort_hashes,
    row_sums,
    run_offsets,
    count_by_key,
)
from tillworks.llm.contexts import (
    ROOT,
    ContextTree,
    HashedTokens,
    ngram_keys,
    extend_contexts,
    words_from_keys,
)
from tillworks.llm.packets import (
    PACKET_SCHEMA,
    KeyFilter,
    Packets,
    RecordCodec,
    estimate_num_buckets,
    estimate_num_passes,
    map_buckets,
    find_hot_keys,
    concat_packets,
)
from tillworks.llm.smoothing import (
    NgramEntries,
    ProbabilityEstimates,
    ContextStats,
    find_key_indices,
    smooth,
    with_ancestors,
)
from tillworks.llm.tasks import (
    checkpointed,
    slice_batches,
    whole_text,
    wide_scan,
    working_tables,
)
from tillworks.operators.relational import union_all
from tillworks.session import get_parallelism

# (key, node, count within one slice) and (word, node, count across all texts), respectively.
_COUNTS = RecordCodec("counts", (np.uint64, np.int32, np.int32))
_NEXT_WORDS = RecordCodec("next-words", (np.uint64, np.int32, np.int64))
# A frequent node with partial sums of its `ContextStats` or of its words' gains.
_NODE_FOLLOWERS = RecordCodec("node-followers", (np.int32, *[np.int64] * 3))
_NODE_GAINS = RecordCodec("node-gains", (np.int32, np.float64))
# (n-gram key, weight, node) for a frequent node, before pruning.
_NODE_WEIGHTS = RecordCodec("node-weights", (np.uint64, np.float64, np.int32))
# The `NgramEntries` columns, followed by the `ContextStats` columns of their contexts.
_RARE_ENTRIES = RecordCodec(
    "entries", (np.uint64, np.uint64, np.uint64, np.int16, *[np.int32] * 4)
)
# An n-gram key at a frequent node, and a child branch that requests its `ProbabilityEstimates`.
_HEIRS = RecordCodec("heirs", (np.uint64, np.uint64))
_ESTIMATES = RecordCodec("estimates", (np.uint64, np.float64, np.float64))
# The hashes of the retained rare contexts, and of the frequent parents of their branches.
_RARE_NODES = RecordCodec("rare-nodes", (np.int64,))
_BRANCH_PARENTS = RecordCodec("branch-parents", (np.int64,))
# Lookup requests as (key, document id), and weights as (key, weight, whether it is a root weight).
_QUESTIONS = RecordCodec("questions", (np.uint64, np.int64))
_WEIGHTS = RecordCodec("weights", (np.uint64, np.float64, np.bool_))
# A document id with partial sums of its token count, known-token count, word weights and context weights.
_SUMS = RecordCodec("sums", (np.int64, np.int32, np.int32, np.float64, np.float64))

# Under leave-one-out, a word seen twice has a discounted count of zero and contributes no gain. So neither a
# context nor its descendants can pass the divergence test unless some word follows it at least this often.
_DECISIVE_COUNT = 3
# Large shuffles run in multiple passes, so only one pass's shuffle files are on disk at a time.
_MAX_TRAINING_PASSES = 2
_MAX_SCORING_PASSES = 3
# The fraction of texts sampled to find contexts and keys worth broadcasting, and the minimum sample size for
# contexts. Both only affect how work is distributed: counts use all texts, and scores do not depend on them.
_CENSUS_SHARE = 1 / 16
_MIN_CENSUS_TEXTS = 10_000


@dataclass(frozen=True)
class TreeOptions:
    max_depth: int = 3
    # A candidate context must precede at least two training tokens. Also requiring a share shrinks the model.
    min_context_share: float = 0.0
    # Minimum Kullback-Leibler divergence from the parent, in nats, for a context to be retained.
    min_divergence: float = 0.01
    # Pseudocounts that a node assigns to its parent's distribution, in addition to the discount of one per word.
    prior_counts: float = 20.0
    # Contexts that precede at least this share of the tokens are broadcast. Does not affect the scores.
    broadcast_share: float = 2e-5

    def __post_init__(self) -> None:
        if self.min_divergence <= 0:
            raise ValueError(
                "min_divergence must be positive: a context equal to its parent is never retained."
            )

    def divergent(
        self, followers: ContextStats, gains: np.ndarray, tokens: int
    ) -> np.ndarray:
        """Return a mask of the candidate contexts that pass the divergence test, given the corpus size `tokens`."""
        is_candidate = followers.tokens >= max(self.min_context_share * tokens, 2)
        return is_candidate & (
            followers.divergences(gains, self.prior_counts) >= self.min_divergence
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model, stored as an additive back-off model.

    A token's log10 probability is that of an unknown word plus, for every node from the root to its state,
    the node's back-off and the node's `weight` for the token, if present in `weights`. The frequent nodes and
    their back-offs are in `tree`. All other nodes pass the `rare` filter and have their back-offs in `weights`.
    That table holds blocks of packed records, since one Spark row per record would cost more than the scoring.
    """

    tree: ContextTree
    rare: KeyFilter
    max_depth: int
    weights: DataFrame
    train_tokens: int
    vocabulary: int

    @property
    def log_unknown(self) -> float:
        return math.log10(0.5 / (self.train_tokens + 0.5 * (self.vocabulary + 1)))


def train(
    documents: DataFrame, options: TreeOptions = TreeOptions()
) -> SuffixTreeModel:
    """Train a model on the full `text` of every row.

    A-Z are lowercased, text is split on ASCII whitespace, and an end token is appended. A null text yields only
    the end token, and duplicate rows are each counted. With empty input, every token has probability 1.
    """
    if options.max_depth == 0:
        return replace(train(documents, replace(options, max_depth=1)), max_depth=0)
    spark = documents.sparkSession
    texts = documents.select(whole_text())
    with working_tables(spark) as checkpoint_result:
        tree, estimated_tokens = _find_frequent_contexts(texts, options)
        if estimated_tokens == 0:
            empty_df = spark.createDataFrame([], PACKET_SCHEMA)
            return SuffixTreeModel(
                tree,
                KeyFilter.of(_keys(_RARE_NODES, empty_df)),
                options.max_depth,
                empty_df,
                0,
                0,
            )
        counts_df, context_stats = _count_frequent_ngrams(
            texts, tree, estimate_num_buckets(spark, estimated_tokens)
        )
        num_tokens = int(context_stats.tokens[ROOT])
        num_passes = estimate_num_passes(spark, 2 * num_tokens, _MAX_TRAINING_PASSES)
        buckets = estimate_num_buckets(spark, 2 * num_tokens // num_passes)
        branches_df = union_all(
            _build_branch_packets(texts, tree, options, buckets, pass_index, num_passes)
            for pass_index in range(num_passes)
        )

        estimates_df = _smooth_frequent_counts(
            counts_df, tree, context_stats, options.prior_counts, buckets
        )
        rare_df = checkpoint_result(
            _compute_rare_weights(
                branches_df, estimates_df, options, num_tokens, buckets
            ),
            "rare-weights",
        )
        pruned_tree = _prune_tree(tree, context_stats, estimates_df, rare_df, options)
        frequent_df = checkpoint_result(
            _NODE_WEIGHTS.scan(
                estimates_df,
                partial(_filter_retained_weights, pruned_tree),
                PACKET_SCHEMA,
            ),
            "frequent-weights",
        )
    return SuffixTreeModel(
        pruned_tree,
        KeyFilter.of(_keys(_RARE_NODES, rare_df)),
        options.max_depth,
        frequent_df.union(_WEIGHTS.among(rare_df)),
        num_tokens,
        int(context_stats.words[ROOT]),
    )


def score(documents: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return `n_tokens`, `n_known` and the log10 probability of the full `text` for each `doc_id`.

    `score` uses the whole tree, and `base_score` uses only its root. A null text yields only the end token.
    Rows that share an id are treated as parts of one document and summed, and rows with a null id are
    dropped. Other columns are ignored.

    The weights of hot keys are broadcast. Every other key is shuffled as a lookup request to the bucket
    that holds its weight, and the results are then shuffled to the document's bucket.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), whole_text()
    )
    spark = documents.sparkSession
    lookups = partial(model.tree.lookups, rare=model.rare, max_depth=model.max_depth)
    sample_df = (
        texts.drop("doc_id")
        .sample(_CENSUS_SHARE, seed=0)
        .coalesce(get_parallelism(spark))
    )
    key_stats = find_hot_keys(
        sample_df, lambda chunk: lookups(HashedTokens.of(chunk))[1]
    )
    hot_weights = _collect_hot_weights(model, key_stats.hot)

    estimated_requests = int(
        (key_stats.total - key_stats.hot_counts.sum()) / _CENSUS_SHARE
    )
    num_passes = estimate_num_passes(spark, estimated_requests, _MAX_SCORING_PASSES)
    buckets = estimate_num_buckets(
        spark, estimated_requests // num_passes + _WEIGHTS.count(model.weights)
    )
    weights_df = _WEIGHTS.scan(
        model.weights, partial(_WEIGHTS.pack, buckets), PACKET_SCHEMA
    )

    def compute_pass_sums(pass_index: int) -> DataFrame:
        pass_df = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index
        )
        requests_df = wide_scan(
            pass_df,
            partial(_emit_weight_lookups, lookups, hot_weights, buckets),
            PACKET_SCHEMA,
        )
        partial_sums_df = map_buckets(
            requests_df.union(weights_df),
            partial(_resolve_weight_lookups, buckets),
            PACKET_SCHEMA,
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, words double, contexts double"
        )
        return checkpointed(
            map_buckets(partial_sums_df, _merge_partial_sums, schema), "sums"
        )

    sums_df = union_all(map(compute_pass_sums, range(num_passes)))
    base_score = F.col("n_tokens") * model.log_unknown + F.col("words")
    return sums_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("contexts")).alias("score"),
    )


def _find_frequent_contexts(
    texts: DataFrame, options: TreeOptions
) -> tuple[ContextTree, int]:
    """Return a tree of the contexts that reach `broadcast_share` in a sample, and the estimated total token count.

    Each slice emits only the contexts that reach half that share of its own tokens. The omitted counts
    sum to less than half the share overall, so no context that is frequent in the sample is missed, and
    at most 2 / `broadcast_share` are found per depth. Every other context is counted as part of a branch.
    """
    min_share = options.broadcast_share / 2
    max_depth = options.max_depth
    sample_fraction = min(
        max(_CENSUS_SHARE, _MIN_CENSUS_TEXTS / max(texts.count(), 1)), 1.0
    )
    partial_counts_df = wide_scan(
        texts.sample(sample_fraction, seed=0).coalesce(
            get_parallelism(texts.sparkSession)
        ),
        lambda chunk: HashedTokens.of(chunk).frequent_contexts(min_share, max_depth),
        "context long, parent long, depth int, count long",
    )
    counts_df = partial_counts_df.groupBy("context", "parent", "depth").agg(
        F.sum("count").alias("count")
    )
    contexts_df = checkpointed(counts_df, "contexts")
    num_tokens = contexts_df.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
    frequent_df = contexts_df.filter(
        (F.col("depth") > 0) & (F.col("count") >= max(min_share * num_tokens, 1))
    ).drop("count")
    return ContextTree.of(
        *(column.to_numpy() for column in frequent_df.toArrow().columns)
    ), int(num_tokens / sample_fraction)


def _count_frequent_ngrams(
    texts: DataFrame, tree: ContextTree, buckets: int
) -> tuple[DataFrame, ContextStats]:
    """Return the `_NEXT_WORDS` records and per-node totals. Words seen once get a record only at the root."""
    partial_counts_df = wide_scan(
        texts, partial(_count_next_words, tree, buckets), PACKET_SCHEMA
    )
    counts_df = checkpointed(
        map_buckets(
            partial_counts_df, partial(_merge_counts, tree, buckets), PACKET_SCHEMA
        ),
        "counts",
    )
    return _NEXT_WORDS.among(counts_df), ContextStats(
        *_collect_node_sums(tree, _NODE_FOLLOWERS, counts_df)
    )


def _sum_by_node(nodes: np.ndarray, *figures: np.ndarray) -> list[np.ndarray]:
    """Return the distinct nodes and the per-node sums of each array in `figures`."""
    distinct_nodes = np.flatnonzero(np.bincount(nodes))
    return [
        distinct_nodes,
        *(np.bincount(nodes, metric)[distinct_nodes] for metric in figures),
    ]


def _collect_node_sums(
    tree: ContextTree, codec: RecordCodec, packets_df: DataFrame
) -> Iterator[np.ndarray]:
    """Yield the per-node sums of each metric in the records. The tree size bounds the data collected."""
    metric_dtypes = {f"figure_{i}": dtype for i, dtype in enumerate(codec.dtypes[1:])}
    partial_sums_df = codec.scan(
        packets_df,
        _sum_by_node,
        ", ".join(["node long", *(f"{name} double" for name in metric_dtypes)]),
    )
    nodes, *columns = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("node")
        .sum(*metric_dtypes)
        .toArrow()
        .columns
    )
    for column, dtype in zip(columns, metric_dtypes.values()):
        sums = np.zeros(len(tree.contexts), dtype)
        sums[nodes] = column
        yield sums


def _keys(codec: RecordCodec, packets_df: DataFrame) -> DataFrame:
    """Unpack single-hash records into a `key` column."""
    return codec.scan(packets_df, lambda hashes: [hashes], "key long")


def _count_next_words(tree: ContextTree, buckets: int, texts: pa.Array) -> Packets:
    nodes, keys = _concat_columns(map(tree.walk, _tokenize_in_chunks(texts)))
    unique_indices, counts = count_by_key(keys)
    return _COUNTS.pack(buckets, keys[unique_indices], nodes[unique_indices], counts)


def _merge_counts(tree: ContextTree, buckets: int, bucket: pa.Table) -> Packets:
    keys, nodes, counts = _COUNTS.unpack(bucket)
    unique_indices, counts = count_by_key(keys, counts)
    nodes = nodes[unique_indices]
    entry_indices = np.flatnonzero((counts > 1) | (nodes == ROOT))
    words = words_from_keys(
        tree.contexts[nodes[entry_indices]], keys[unique_indices[entry_indices]]
    )
    return concat_packets(
        _NEXT_WORDS.pack(buckets, words, nodes[entry_indices], counts[entry_indices]),
        _NODE_FOLLOWERS.blocks(
            *_sum_by_node(nodes, counts, np.ones(len(nodes)), counts == 1)
        ),
    )


def _smooth_frequent_counts(
    counts_df: DataFrame,
    tree: ContextTree,
    followers: ContextStats,
    prior: float,
    buckets: int,
) -> DataFrame:
    """Smooth the counts, bucketed by word. Even a very common word has at most one count per node."""
    smoothed_df = map_buckets(
        counts_df,
        partial(_smooth_words, tree, followers, prior, buckets),
        PACKET_SCHEMA,
    )
    return checkpointed(smoothed_df, "estimates")


def _smooth_words(
    tree: ContextTree,
    followers: ContextStats,
    prior: float,
    buckets: int,
    bucket: pa.Table,
) -> Packets:
    words, nodes, counts = _NEXT_WORDS.unpack(bucket)
    is_root = nodes == ROOT
    root_estimates = ProbabilityEstimates.at_root(
        words[is_root],
        counts[is_root],
        followers.tokens[ROOT] + 0.5 * (followers.words[ROOT] + 1),
    )
    root_columns = (
        nodes[is_root],
        *root_estimates,
        np.log10(2 * counts[is_root] + 1),
        np.zeros(is_root.sum()),
    )

    words = words[~is_root]
    nodes = nodes[~is_root]
    counts = counts[~is_root]
    entries = NgramEntries(
        tree.contexts[nodes],
        tree.contexts[tree.parents[nodes]],
        words,
        tree.depths[nodes],
        counts,
    )
    estimates, weights, gains = smooth(
        entries, followers.at(nodes), root_estimates, prior
    )
    nodes, keys, *probabilities, weights, gains = _concat_columns(
        [root_columns, (nodes, *estimates, weights, gains)]
    )
    return concat_packets(
        _ESTIMATES.pack(buckets, keys, *probabilities),
        _NODE_WEIGHTS.blocks(keys, weights, nodes),
        _NODE_GAINS.blocks(*_sum_by_node(nodes, gains)),
    )


def _filter_retained_weights(
    tree: ContextTree, keys: np.ndarray, weights: np.ndarray, nodes: np.ndarray
) -> Packets:
    is_retained = tree.retained[nodes]
    return _WEIGHTS.blocks(
        keys[is_retained], weights[is_retained], nodes[is_retained] == ROOT
    )


def _prune_tree(
    tree: ContextTree,
    followers: ContextStats,
    estimates_df: DataFrame,
    rare: DataFrame,
    options: TreeOptions,
) -> ContextTree:
    """Prune the tree with the divergence test and set its back-offs. Parents of retained branches are also kept."""
    (gains,) = _collect_node_sums(tree, _NODE_GAINS, estimates_df)
    is_retained = options.divergent(followers, gains, followers.tokens[ROOT])
    branch_parents = _keys(_BRANCH_PARENTS, rare).distinct().toArrow()["key"].to_numpy()
    is_retained[[ROOT, *tree.index.find(branch_parents.view(np.uint64))]] = True
    backoffs = np.where(
        tree.depths > 0, followers.log_backoffs(options.prior_counts), 0
    )
    return replace(
        tree, retained=with_ancestors(is_retained, tree.parents), log_backoffs=backoffs
    )


def _branch_codec(depth: int, max_depth: int) -> RecordCodec:
    """Return the codec for the columns that `ContextTree.exits` produces at this depth."""
    return RecordCodec(
        f"branches-{depth}",
        (np.uint64, np.int32, np.uint64, *[np.uint64] * (max_depth - depth)),
    )


def _build_branch_packets(
    texts: DataFrame,
    tree: ContextTree,
    options: TreeOptions,
    buckets: int,
    pass_index: int,
    parts: int,
) -> DataFrame:
    """Build the `_RARE_ENTRIES` and `_HEIRS` packets for the branches assigned to one pass."""

    def partition_by_branch(chunk: pa.Array) -> Packets:
        traversals = (
            tree.exits(tokens, options.max_depth, pass_index, parts)
            for tokens in _tokenize_in_chunks(chunk)
        )
        exits_by_depth = enumerate(map(_concat_columns, zip(*map(list, traversals))), 1)
        return concat_packets(
            *(
                _branch_codec(depth, options.max_depth).pack(buckets, *columns)
                for depth, columns in exits_by_depth
            )
        )

    branches_df = map_buckets(
        wide_scan(texts, partition_by_branch, PACKET_SCHEMA),
        partial(_count_branches, tree, options, buckets),
        PACKET_SCHEMA,
    )
    return checkpointed(branches_df, "branches")


def _count_branches(
    tree: ContextTree, options: TreeOptions, buckets: int, bucket: pa.Table
) -> Packets:
    levels = []
    for depth in range(1, options.max_depth + 1):
        branches, nodes, *words = _branch_codec(depth, options.max_depth).unpack(bucket)
        levels += _generate_rare_entries(
            depth, branches, branches, tree.contexts[nodes], *words
        )
    branches, contexts, parents, words, *metrics = _concat_columns(levels)
    # These branches stay co-located in this bucket, so request each parent estimate only once.
    request_indices = np.flatnonzero(contexts == branches)
    request_indices = request_indices[
        count_by_key(ngram_keys(parents[request_indices], words[request_indices]))[0]
    ]
    return concat_packets(
        _RARE_ENTRIES.pack(buckets, contexts, parents, words, *metrics, by=branches),
        _HEIRS.pack(
            buckets,
            ngram_keys(parents[request_indices], words[request_indices]),
            branches[request_indices],
        ),
    )


def _generate_rare_entries(depth: int, *tokens: np.ndarray) -> Iterator[Sequence]:
    """Yield the branch and `_RARE_ENTRIES` columns of contexts that may be retained, then recurse into longer ones.

    `tokens` holds each token's branch, context at this depth, parent context, word and older context words.
    """
    branches, contexts, parents, words, *history = tokens
    unique_indices, counts = count_by_key(ngram_keys(contexts, words))
    eligible_contexts = contexts[unique_indices[counts >= _DECISIVE_COUNT]]
    nodes = KeyIndex.of(eligible_contexts[count_by_key(eligible_contexts)[0]]).find(
        contexts
    )
    is_repeated = (counts > 1) & (nodes[unique_indices] >= 0)
    entry_indices = unique_indices[is_repeated]
    entry_nodes = nodes[entry_indices]
    num_tokens, num_distinct, num_repeated = (
        np.bincount(node_ids[node_ids >= 0])[entry_nodes]
        for node_ids in (nodes, nodes[unique_indices], entry_nodes)
    )
    hashes = (column[entry_indices] for column in (branches, contexts, parents, words))
    yield *hashes, np.full(len(entry_indices), depth), counts[
        is_repeated
    ], num_tokens, num_distinct, num_distinct - num_repeated
    if history:
        # Extend only the eligible contexts, since a word's count cannot increase in a longer context.
        eligible_indices = np.flatnonzero(nodes >= 0)
        branches, parents, words, oldest_words, *history = (
            column[eligible_indices] for column in (branches, contexts, words, *history)
        )
        yield from _generate_rare_entries(
            depth + 1,
            branches,
            extend_contexts(parents, oldest_words, depth + 1),
            parents,
            words,
            *history,
        )


def _compute_rare_weights(
    branches_df: DataFrame,
    estimates_df: DataFrame,
    options: TreeOptions,
    tokens: int,
    buckets: int,
) -> DataFrame:
    """Return the retained `_RARE_NODES` with their `_WEIGHTS` (including back-offs) and `_BRANCH_PARENTS`."""
    lookup_df = _HEIRS.among(branches_df).union(_ESTIMATES.among(estimates_df))
    entries_df = _RARE_ENTRIES.among(branches_df).union(
        map_buckets(
            lookup_df, partial(_propagate_parent_estimates, buckets), PACKET_SCHEMA
        )
    )
    return map_buckets(
        entries_df, partial(_prune_branches, options, tokens), PACKET_SCHEMA
    )


def _propagate_parent_estimates(buckets: int, bucket: pa.Table) -> Packets:
    estimates, (keys, branches) = ProbabilityEstimates(
        *_ESTIMATES.unpack(bucket)
    ), _HEIRS.unpack(bucket)
    key_indices = find_key_indices(estimates.keys, keys)
    return _ESTIMATES.pack(
        buckets, *(column[key_indices] for column in estimates), by=branches
    )


def _prune_branches(options: TreeOptions, tokens: int, bucket: pa.Table) -> Packets:
    columns = _RARE_ENTRIES.unpack(bucket)
    num_entry_fields = len(NgramEntries._fields)
    entries = NgramEntries(*columns[:num_entry_fields])
    context_stats = ContextStats(*columns[num_entry_fields:])
    estimates, weights, gains = smooth(
        entries,
        context_stats,
        ProbabilityEstimates(*_ESTIMATES.unpack(bucket)),
        options.prior_counts,
    )

    contexts, first_indices, nodes = np.unique(
        entries.contexts, return_index=True, return_inverse=True
    )
    context_stats = context_stats.at(first_indices)
    parents = entries.parents[first_indices]
    parent_indices = KeyIndex.of(contexts).find(parents)
    is_retained = with_ancestors(
        options.divergent(context_stats, np.bincount(nodes, gains), tokens),
        parent_indices,
    )

    entry_mask = is_retained[nodes]
    keys = np.concatenate([estimates.keys[entry_mask], contexts[is_retained]])
    weights = np.concatenate(
        [
            weights[entry_mask],
            context_stats.log_backoffs(options.prior_counts)[is_retained],
        ]
    )
    return concat_packets(
        _WEIGHTS.blocks(keys, weights, np.zeros(len(keys), bool)),
        _RARE_NODES.blocks(contexts[is_retained]),
        _BRANCH_PARENTS.blocks(np.unique(parents[is_retained & (parent_indices < 0)])),
    )


@dataclass(frozen=True)
class _WeightTable:
    """A bounded subset of a model's weights: each key's root weight and the sum of its non-root weights."""

    index: KeyIndex
    words: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, weights: np.ndarray, is_root: np.ndarray
    ) -> _WeightTable:
        order = argsort_hashes(keys)
        keys, weights, is_root = keys[order], weights[order], is_root[order]
        offsets = run_offsets(keys)
        weight_sums = (
            row_sums(weights * mask, offsets, np.float64)
            for mask in (is_root, ~is_root)
        )
        return cls(KeyIndex.of(keys[offsets[:-1]]), *weight_sums)

    def sums(self, key_indices: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
        """Return the `_SUMS` columns for each run of equal document ids, given their keys' positions in the index."""
        matched = np.flatnonzero(key_indices >= 0)
        doc_ids, key_indices = doc_ids[matched], key_indices[matched]
        offsets = run_offsets(doc_ids)
        word_weights = self.words.take(key_indices)
        partial_sums = (
            row_sums(column, offsets, np.float64)
            for column in (
                word_weights > 0,
                word_weights,
                self.contexts.take(key_indices),
            )
        )
        return [doc_ids[offsets[:-1]], np.zeros(len(offsets) - 1), *partial_sums]


def _collect_hot_weights(model: SuffixTreeModel, hot_keys: KeyIndex) -> _WeightTable:
    """Collect the weights of a bounded set of keys. Missing keys get 0, so they never trigger a lookup request."""

    def filter_hot_keys(keys: np.ndarray, *figures: np.ndarray) -> Sequence:
        hot_indices = np.flatnonzero(hot_keys.find(keys) >= 0)
        return [column[hot_indices] for column in (keys.view(np.int64), *figures)]

    collected = _WEIGHTS.scan(
        model.weights, filter_hot_keys, "key long, weight double, at_root boolean"
    ).toArrow()
    matched_keys, weights, is_root = (column.to_numpy() for column in collected.columns)
    keys = np.append(matched_keys.view(np.uint64), hot_keys.keys)
    padding = (0, len(hot_keys.keys))
    return _WeightTable.of(keys, np.pad(weights, padding), np.pad(is_root, padding))


def _emit_weight_lookups(
    lookups: Callable,
    hot: _WeightTable,
    buckets: int,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> Packets:
    """Emit partial sums from the broadcast weights, and lookup requests for all other keys."""
    partial_sums, requests = [], []
    for chunk_ids, chunk in slice_batches(
        [pa.record_batch({"doc_id": doc_ids, "text": texts})]
    ):
        ids = chunk_ids.to_numpy()
        tokens = HashedTokens.of(chunk)
        row_indices, keys, backoffs = lookups(tokens)
        key_doc_ids = ids[row_indices]
        key_indices = hot.index.find(keys)
        zeros = np.zeros(len(ids))
        partial_sums += [
            (ids, np.diff(tokens.bounds), zeros, zeros, backoffs),
            hot.sums(key_indices, key_doc_ids),
        ]
        cold_indices = np.flatnonzero(key_indices < 0)
        requests.append((keys[cold_indices], key_doc_ids[cold_indices]))
    return concat_packets(
        _SUMS.pack(buckets, *_concat_columns(partial_sums)),
        _QUESTIONS.pack(buckets, *_concat_columns(requests)),
    )


def _resolve_weight_lookups(buckets: int, bucket: pa.Table) -> Packets:
    weights, (keys, doc_ids) = _WeightTable.of(
        *_WEIGHTS.unpack(bucket)
    ), _QUESTIONS.unpack(bucket)
    partial_sums = weights.sums(weights.index.find(keys), doc_ids)
    return concat_packets(
        _SUMS.pack(buckets, *partial_sums), _SUMS.pack(buckets, *_SUMS.unpack(bucket))
    )


def _merge_partial_sums(bucket: pa.Table) -> Sequence:
    doc_ids, *columns = _SUMS.unpack(bucket)
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    doc_indices = encoded_ids.indices.to_numpy().astype(np.intp)
    return [
        encoded_ids.dictionary.to_numpy(),
        *(np.bincount(doc_indices, column) for column in columns),
    ]


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[HashedTokens]:
    """Tokenize in chunks that fit the CPU cache. Wide slices fill packets better, but are slower to traverse whole."""
    return (
        HashedTokens.of(chunk)
        for (chunk,) in slice_batches([pa.record_batch({"text": texts})])
    )


def _concat_columns(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]
