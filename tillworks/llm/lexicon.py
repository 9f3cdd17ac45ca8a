"""A minimal acyclic finite-state transducer (FST) from words to token ids, in a memory-mappable format.

Words with a common prefix share states. Ids are emitted on the earliest arc where they are common to all
words passing through it, and equivalent states are then merged so that suffixes are shared as well
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", CIAA 2000).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import to_list_array, lengths_to_offsets

# This byte never occurs in UTF-8, so it is a safe word terminator. Its arc leads to the only final state.
_END_OF_WORD = b"\xff"

# (input label, output token ids, target state)
_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile distinct words and their token ids into a transducer, serialized as an Arrow IPC file of arcs."""
    state_ids: dict[tuple[_Arc, ...], int] = {(): 0}
    # The finalized arcs of each state on the path of the most recently added word.
    path: list[list[_Arc]] = [[]]
    previous_word = b""

    def minimize_to_depth(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            common_output = commonprefix([ids for _, ids, _ in arcs])
            signature = tuple(
                [
                    (label, ids[len(common_output) :], target)
                    for label, ids, target in arcs
                ]
            )
            path[-1].append(
                (
                    previous_word[len(path) - 1],
                    common_output,
                    state_ids.setdefault(signature, len(state_ids)),
                )
            )

    for word, ids in sorted(
        (word.encode() + _END_OF_WORD, tuple(ids)) for word, ids in entries
    ):
        minimize_to_depth(len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) - len(path)))
        path[-1].append((word[-1], ids, 0))
        previous_word = word
    minimize_to_depth(0)

    # The start state comes last.
    arcs_by_state = [*state_ids, path[0]]
    arcs = pa.record_batch(
        {
            "key": pa.array(
                [
                    state << 8 | arc[0]
                    for state, arcs in enumerate(arcs_by_state)
                    for arc in arcs
                ],
                pa.int64(),
            ),
            "ids": pa.array(
                [arc[1] for arcs in arcs_by_state for arc in arcs], pa.list_(pa.int32())
            ),
            "target": pa.array(
                [arc[2] for arcs in arcs_by_state for arc in arcs], pa.int32()
            ),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, arcs.schema) as writer:
        writer.write_batch(arcs)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Lexicon:
    """Transducer arcs sorted by their packed (state, label) key. All arrays are zero-copy views of the file."""

    keys: np.ndarray
    outputs: pa.ListArray
    targets: np.ndarray

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map the file so that all workers on a machine share one copy."""
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(arcs["key"].to_numpy(), arcs["ids"], arcs["target"].to_numpy())

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token ids. Vectorized across words, one byte per step."""
        terminated_words = pc.binary_join_element_wise(
            words.cast(pa.binary()), b"", _END_OF_WORD
        )
        labels = np.frombuffer(terminated_words.buffers()[2], np.uint8)
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        positions = np.frombuffer(terminated_words.buffers()[1], np.int32)[active_rows]
        states = np.repeat(self.keys[-1:] >> 8, len(active_rows))

        in_lexicon = np.zeros(len(words), bool)
        row_indices = [active_rows[:0]]
        visited_arcs = [active_rows[:0]]
        while len(active_rows):
            lookup_keys = states << 8 | labels[positions]
            arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            active_rows = active_rows[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            row_indices.append(active_rows)
            visited_arcs.append(arcs)
            at_end = labels[positions] == ord(_END_OF_WORD)
            in_lexicon[active_rows[at_end]] = True
            active_rows = active_rows[~at_end]
            positions = positions[~at_end] + 1
            states = self.targets[arcs[~at_end]].astype(np.int64)

        row_indices = np.concatenate(row_indices)
        visited_arcs = np.concatenate(visited_arcs)
        row_indices, visited_arcs = (
            row_indices[in_lexicon[row_indices]],
            visited_arcs[in_lexicon[row_indices]],
        )
        outputs = self.outputs.take(
            visited_arcs[np.argsort(row_indices, kind="stable")]
        )
        return in_lexicon, concat_list_groups(
            outputs,
            lengths_to_offsets(
                np.bincount(row_indices, minlength=len(words))[in_lexicon]
            ),
        )


def concat_list_groups(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, delimited by `bounds`, into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[bounds])
