"""Smoothed next-word distributions for suffix tree nodes, and the criterion for pruning nodes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import KeyIndex, argsort_hashes
from tillworks.llm.contexts import ngram_keys


class ContextStats(NamedTuple):
    """Next-word counts for each context: total tokens, distinct words, and singletons (words seen once)."""

    tokens: np.ndarray
    words: np.ndarray
    singles: np.ndarray

    def at(self, indices: np.ndarray) -> ContextStats:
        return ContextStats(*(column[indices] for column in self))

    def log_backoffs(self, prior: float) -> np.ndarray:
        """Return each context's log10 backoff weight: the probability mass given to its parent's distribution."""
        return np.log10((self.words + prior) / (self.tokens + prior))

    def divergences(self, gains: np.ndarray, prior: float) -> np.ndarray:
        """Return each context's gain over its parent in nats per token, given the `gains` of its repeated words."""
        left_out_backoff_mass = (
            np.where(self.singles > 0, self.words, self.tokens) + prior - 1
        )
        return (
            gains
            + self.singles * np.log(left_out_backoff_mass / (self.tokens + prior - 1))
        ) / self.tokens


class NgramEntries(NamedTuple):
    """Words that occur more than once after a context. Contexts, parents and words are stored as hashes."""

    contexts: np.ndarray
    parents: np.ndarray
    words: np.ndarray
    depths: np.ndarray
    counts: np.ndarray


class ProbabilityEstimates(NamedTuple):
    """Word probabilities at each node, by n-gram key. `left_out` holds the leave-one-out estimates."""

    keys: np.ndarray
    probabilities: np.ndarray
    left_out: np.ndarray

    @classmethod
    def at_root(
        cls, words: np.ndarray, counts: np.ndarray, total_mass: float
    ) -> ProbabilityEstimates:
        return cls(
            words,
            (counts + 0.5) / total_mass,
            (counts - 0.5) / max(total_mass - 1, 0.5),
        )


def smooth(
    entries: NgramEntries,
    context_stats: ContextStats,
    inherited: ProbabilityEstimates,
    prior: float,
) -> tuple[ProbabilityEstimates, np.ndarray, np.ndarray]:
    """Return each entry's smoothed estimates, weight, and log-likelihood gain over its parent context in nats.

    Each entry's (parent, word) pair must be in `entries` or `inherited`. Gains use the leave-one-out
    probabilities, so a chance repeat after a rare context contributes no gain.
    """
    n_entries = len(entries.counts)
    counts = entries.counts
    keys = np.concatenate([ngram_keys(entries.contexts, entries.words), inherited.keys])
    probabilities = np.concatenate([np.empty(n_entries), inherited.probabilities])
    left_out = np.concatenate([np.empty(n_entries), inherited.left_out])
    parent_indices = find_key_indices(keys, ngram_keys(entries.parents, entries.words))
    backoff_mass = context_stats.words + prior
    total_mass = context_stats.tokens + prior
    for depth in np.unique(entries.depths):
        idx = np.flatnonzero(entries.depths == depth)
        probabilities[idx] = (
            counts[idx] - 1 + backoff_mass[idx] * probabilities[parent_indices[idx]]
        ) / total_mass[idx]
        left_out[idx] = (
            counts[idx] - 2 + backoff_mass[idx] * left_out[parent_indices[idx]]
        ) / (total_mass[idx] - 1)
    weights = np.log10(
        1 + (counts - 1) / (backoff_mass * probabilities[parent_indices])
    )
    gains = counts * np.log(left_out[:n_entries] / left_out[parent_indices])
    return (
        ProbabilityEstimates(
            keys[:n_entries], probabilities[:n_entries], left_out[:n_entries]
        ),
        weights,
        gains,
    )


def with_ancestors(is_selected: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return a mask of the selected nodes and all their ancestors. In `parents`, -1 marks a missing parent."""
    is_retained = np.zeros(len(is_selected), bool)
    frontier = np.flatnonzero(is_selected)
    while len(frontier):
        is_retained[frontier] = True
        frontier = parents[frontier]
        frontier = frontier[(frontier >= 0) & ~is_retained[frontier]]
    return is_retained


def find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return an index into the unsorted `keys` for each hash in `lookup_keys`, all of which must be present."""
    order = argsort_hashes(keys)
    return order[KeyIndex.of(keys[order]).find(lookup_keys)]
