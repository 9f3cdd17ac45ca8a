"""Frequent nodes of a probabilistic suffix tree, and traversal from the root to each token's state.

An n-gram is keyed by a polynomial hash of its word hashes, with exponent 0 for the most recent word. The
hash is therefore the same whether the n-gram is treated as a context or as a (context, next word) pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    hash_to_bucket,
    argsort_hashes,
    parent_row_indices,
    positions_in_row,
    run_offsets,
)
from tillworks.llm.packets import KeyFilter
from tillworks.llm.words import NOT_WHITE_SPACE, Words

# The empty context has hash 0, so it sorts first among the nodes.
ROOT = 0
# Sentinel hashes for the end-of-text token and for padding before the start of a text.
_END_HASH = np.uint64(0xD1B54A32D192ED03)
_START_HASH = np.uint64(0x2545F4914F6CDD1D)


def extend_contexts(
    contexts: np.ndarray, preceding_words: np.ndarray, depth: int
) -> np.ndarray:
    """Prepend one word to each context and return the context hashes at `depth`."""
    return contexts + preceding_words * np.uint64(
        pow(int(GOLDEN_GAMMA), depth - 1, 1 << 64)
    )


def ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the n-gram hash of each context followed by its word."""
    return contexts * GOLDEN_GAMMA + words


def words_from_keys(contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Recover word hashes from n-gram keys and their contexts. Inverse of `ngram_keys`."""
    return keys - contexts * GOLDEN_GAMMA


@dataclass(frozen=True)
class HashedTokens:
    """Word hashes for a batch of texts, with an end-of-text token appended to each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTokens:
        words = Words.split(texts, NOT_WHITE_SPACE)
        offsets = words.bounds + np.arange(len(words.bounds))
        return cls(
            np.insert(words.hashes(), words.bounds[1:], _END_HASH),
            offsets,
            positions_in_row(offsets),
        )

    def before(self, token_indices: np.ndarray, depth: int) -> np.ndarray:
        """Return the hash of the word `depth` positions before each given token."""
        return np.where(
            self.positions[token_indices] >= depth,
            self.hashes.take(token_indices - depth, mode="clip"),
            _START_HASH,
        )

    def extend(
        self, contexts: np.ndarray, token_indices: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the given tokens' contexts to `depth` by prepending one word."""
        return extend_contexts(contexts, self.before(token_indices, depth), depth)

    def frequent_contexts(self, min_support: float, max_depth: int) -> Sequence:
        """Return the hash, parent hash, depth and count of contexts with relative frequency >= `min_support`."""
        num_tokens = len(self.hashes)
        token_indices = np.arange(num_tokens)
        parents = np.zeros(num_tokens, np.uint64)
        levels = [([0], [0], [0], [num_tokens])]
        for depth in range(1, max_depth + 1):
            contexts = self.extend(parents, token_indices, depth)
            order = argsort_hashes(contexts)
            offsets = run_offsets(contexts[order])
            counts = np.diff(offsets)
            is_frequent = counts >= min_support * num_tokens
            first_indices = order[offsets[:-1][is_frequent]]
            hash_columns = contexts[first_indices].view(np.int64), parents[
                first_indices
            ].view(np.int64)
            levels.append(
                (*hash_columns, np.full(len(first_indices), depth), counts[is_frequent])
            )
            active = np.sort(order[np.repeat(is_frequent, counts)])
            token_indices = token_indices[active]
            parents = contexts[active]
        return [np.concatenate(column) for column in zip(*levels)]


@dataclass(frozen=True)
class ContextTree:
    """Suffix tree nodes, indexed in context hash order."""

    index: KeyIndex
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    log_backoffs: np.ndarray

    @classmethod
    def of(
        cls, contexts: np.ndarray, parents: np.ndarray, depths: np.ndarray
    ) -> ContextTree:
        """Build a tree from the root and `contexts`, all retained. Each parent must be the root or in `contexts`."""
        contexts, parents = (
            np.append(hashes, 0).view(np.uint64) for hashes in (contexts, parents)
        )
        order = argsort_hashes(contexts)
        index = KeyIndex.of(contexts[order])
        size = len(order)
        return cls(
            index,
            index.find(parents[order]),
            np.append(depths, 0)[order],
            np.ones(size, bool),
            np.zeros(size),
        )

    @property
    def contexts(self) -> np.ndarray:
        return self.index.keys

    def walk(self, tokens: HashedTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and n-gram key at every step from the root to each token's longest matching context."""
        token_indices = np.arange(len(tokens.hashes))
        contexts = np.zeros(len(token_indices), np.uint64)
        nodes = [np.full(len(token_indices), ROOT, np.int32)]
        keys = [tokens.hashes]
        for depth in range(1, self.depths.max() + 1):
            contexts = tokens.extend(contexts, token_indices, depth)
            child_nodes = self.index.find(contexts)
            active = np.flatnonzero(child_nodes >= 0)
            token_indices = token_indices[active]
            contexts = contexts[active]
            nodes.append(child_nodes[active])
            keys.append(ngram_keys(contexts, tokens.hashes[token_indices]))
        return np.concatenate(nodes), np.concatenate(keys)

    def exits(
        self, tokens: HashedTokens, max_depth: int, bucket: int, num_buckets: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield, for each depth, the tokens whose context first falls outside the tree at that depth.

        The columns are the context, its parent node, the token's word and the earlier words up to `max_depth`.
        Contexts are hash-partitioned into `num_buckets`, and only tokens whose context is in `bucket` are yielded.
        """
        token_indices = np.arange(len(tokens.hashes))
        nodes = np.full(len(token_indices), ROOT, np.int32)
        for depth in range(1, max_depth + 1):
            contexts = tokens.extend(self.contexts[nodes], token_indices, depth)
            child_nodes = self.index.find(contexts)
            unmatched = np.flatnonzero(
                (child_nodes < 0) & (hash_to_bucket(contexts, num_buckets) == bucket)
            )
            exit_indices = token_indices[unmatched]
            preceding_words = (
                tokens.before(exit_indices, lag)
                for lag in range(depth + 1, max_depth + 1)
            )
            yield [
                contexts[unmatched],
                nodes[unmatched],
                tokens.hashes[exit_indices],
                *preceding_words,
            ]
            active = np.flatnonzero(child_nodes >= 0)
            token_indices = token_indices[active]
            nodes = child_nodes[active]

    def lookups(
        self, tokens: HashedTokens, rare: KeyFilter, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and key of each n-gram that may have a weight, and each text's in-tree back-off sum.

        Traversal continues through contexts that pass the `rare` filter. False positives have no weights.
        A rare context's back-off is stored as a weight under its own hash. The previous token usually
        emits that same key, in which case it is not emitted again.
        """
        row_indices = parent_row_indices(tokens.bounds)
        backoffs = np.zeros(len(tokens.bounds) - 1)
        token_indices = np.arange(len(row_indices))
        contexts = np.zeros(len(row_indices), np.uint64)
        key_rows, keys = [row_indices], [tokens.hashes]
        for depth in range(1, max_depth + 1):
            contexts = tokens.extend(contexts, token_indices, depth)
            nodes = self.index.find(contexts)
            is_frequent = nodes >= 0
            is_rare = ~is_frequent & rare.passes(contexts)
            not_emitted = np.flatnonzero(
                is_rare
                & (
                    (np.diff(token_indices, prepend=-1) > 1)
                    | (tokens.positions[token_indices] == 0)
                )
            )
            is_retained = is_frequent & self.retained[nodes]
            backoffs += np.bincount(
                row_indices, self.log_backoffs[nodes] * is_retained, len(backoffs)
            )
            key_rows.append(row_indices[not_emitted])
            keys.append(contexts[not_emitted])

            active = np.flatnonzero(is_retained | is_rare)
            token_indices = token_indices[active]
            contexts = contexts[active]
            row_indices = row_indices[active]
            key_rows.append(row_indices)
            keys.append(ngram_keys(contexts, tokens.hashes[token_indices]))
        return np.concatenate(key_rows), np.concatenate(keys), backoffs
