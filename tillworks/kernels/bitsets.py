"""Compute product co-occurrence in large baskets from per-product bitsets with one bit per basket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUERIES_PER_BATCH = 256


def large_basket_overlap(
    weights: np.ndarray, bits: pa.Array, other_bits: pa.Array
) -> pa.Array:
    """Return the count (`giants`) and total `weight` of the large baskets shared by each bitset pair."""
    intersection = (
        (bits.flatten().to_numpy() & other_bits.flatten().to_numpy())
        .view(np.uint8)
        .reshape(len(bits), -1)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    weight_sums = sum(
        (byte_to_bits @ bit_weights)[column]
        for bit_weights, column in zip(weights.reshape(-1, 8), intersection.T)
    )
    basket_counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return pa.record_batch(
        {"giants": basket_counts, "weight": weight_sums}
    ).to_struct_array()


def strongest_in_slab(
    weights: np.ndarray, places: int, margin: float, seekers: pa.Table, slab: pa.Table
) -> pa.Table:
    """Return the top `places` products in `slab` per query cohort, plus any within `margin` of the cutoff.

    The score (`pull`) is the shared weight divided by the square root of the product's support. Scores below
    the cohort's `floor` in `seekers` are dropped, and ties are limited to the `places` lowest ids.
    """
    slab = slab.sort_by("other_id")
    # The fractional term distinguishes zero-weight overlap from no overlap, and always sums to less than 1.
    weighted_membership = _unpack_bitsets(slab["other_bits"]).T * (
        weights[:, None] + 0.5 ** len(weights).bit_length()
    )
    norms = np.sqrt(slab["support"].to_numpy())
    results = []
    for batch in seekers.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        weight_sums = _unpack_bitsets(batch["bits"]) @ weighted_membership
        shared_weights = np.floor(weight_sums)
        scores = np.where(weight_sums > 0, shared_weights / norms, -np.inf)
        kth = -min(places, len(norms))
        thresholds = np.maximum(
            np.partition(scores, kth)[:, kth] - margin, batch["floor"].to_numpy()
        )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        sort_keys = np.stack(
            [scores[rows, columns], shared_weights[rows, columns], rows]
        )
        order = np.lexsort(sort_keys)
        is_excess_tie = (
            sort_keys[:, order[places:]] == sort_keys[:, order[:-places]]
        ).all(axis=0)
        selected = np.append(order[:places], order[places:][~is_excess_tie])
        cohorts = batch["cohort"].take(rows[selected])
        other_ids = slab["other_id"].take(columns[selected])
        metrics = {
            "weight": sort_keys[1, selected].astype(np.int64),
            "pull": sort_keys[0, selected],
        }
        results.append(pa.table({"cohort": cohorts, "other_id": other_ids, **metrics}))
    return pa.concat_tables(results)


def _unpack_bitsets(bits: pa.Array | pa.ChunkedArray) -> np.ndarray:
    words = pc.list_flatten(bits).to_numpy()
    return (
        np.unpackbits(words.view(np.uint8), bitorder="little")
        .reshape(len(bits), -1)
        .astype(np.float64)
    )
