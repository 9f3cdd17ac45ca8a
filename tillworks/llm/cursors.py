"""Top-k retrieval for one query on one shard: term-at-a-time for short posting lists, document-at-a-time for long.

See Fontoura et al., "Evaluation Strategies for Top-k Queries over Memory-Resident Inverted Indexes", VLDB
2011. Short lists are summed into accumulators, which act as one more posting list with an upper bound. Their
k-th highest score seeds the threshold, so MaxScore pruning (Turtle and Flood, 1995) applies from the start.
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

_NO_MORE_DOCS = sys.maxsize


class PostingCursor:
    """Forward-only cursor over a posting list sorted by document ID. `bound` is an upper bound on its scores."""

    def __init__(
        self, docs: memoryview, impacts: memoryview, max_impact: int, weight: int = 1
    ) -> None:
        self.docs = docs
        self.impacts = impacts
        self.weight = weight
        self.bound = weight * max_impact
        self._at, self._size = 0, len(docs)

    def score(self, doc_id: int) -> int:
        """Advance to `doc_id` and return its score, or 0 if it is not in the posting list."""
        position = self._at = bisect_left(self.docs, doc_id, self._at)
        return (
            self.weight * self.impacts[position]
            if position < self._size and self.docs[position] == doc_id
            else 0
        )

    def next_above(self, doc_id: int, threshold: int) -> int:
        """Advance to the first document at or after `doc_id` that scores above `threshold`."""
        position = bisect_left(self.docs, doc_id, self._at)
        impacts = self.impacts
        impact_threshold = threshold // self.weight
        while position < self._size and impacts[position] <= impact_threshold:
            position += 1
        self._at = position
        return self.docs[position] if position < self._size else _NO_MORE_DOCS

    def restarted(self) -> PostingCursor:
        return PostingCursor(
            self.docs, self.impacts, self.bound // self.weight, self.weight
        )


def top_k_documents(
    cursors: Sequence[PostingCursor], num_docs: int, k: int, max_short_length: int
) -> list[tuple[int, int]]:
    """Return unordered (score, document ID) pairs for the top `k` documents. Ties go to the lower ID."""
    scores = np.zeros(num_docs, np.int64)
    for cursor in cursors:
        if len(cursor.docs) <= max_short_length:
            scores[np.asarray(cursor.docs)] += cursor.weight * np.asarray(
                cursor.impacts
            )
    doc_ids = np.flatnonzero(scores)
    scores = scores[doc_ids]
    accumulators = PostingCursor(doc_ids.data, scores.data, int(scores.max(initial=0)))
    threshold = int(np.partition(scores, -k)[-k]) - 1 if len(scores) >= k else 0
    return _max_score_top_k(
        [
            accumulators,
            *(cursor for cursor in cursors if len(cursor.docs) > max_short_length),
        ],
        k,
        threshold,
    )


def _max_score_top_k(
    cursors: list[PostingCursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top `k` documents scoring above `threshold`, raising the threshold as results are found."""
    cursors.sort(key=lambda cursor: cursor.bound)
    cumulative_bounds = [0, *accumulate(cursor.bound for cursor in cursors)]
    scoring_cursors = list(zip(cursors, cumulative_bounds))[::-1]
    candidate_cursors = [
        (cursor.restarted(), cumulative_bounds[-1] - cursor.bound) for cursor in cursors
    ]
    heap: list[tuple[int, int]] = []
    doc_id = -1
    while True:
        # Non-essential lists can't exceed the threshold even combined, so only essential lists supply candidates.
        essential = candidate_cursors[bisect_right(cumulative_bounds, threshold) - 1 :]
        doc_id = min(
            [
                lookahead.next_above(doc_id + 1, threshold - others_bound)
                for lookahead, others_bound in essential
            ],
            default=_NO_MORE_DOCS,
        )
        if doc_id == _NO_MORE_DOCS:
            return [(score, -negated_id) for score, negated_id in heap]
        score = 0
        for cursor, remaining_bound in scoring_cursors:
            score += cursor.score(doc_id)
            if score + remaining_bound <= threshold:
                break
        else:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == k:
                threshold = heap[0][0]
