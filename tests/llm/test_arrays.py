"""The array steps that run inside tasks, against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.llm.arrays import KeyIndex, argsort_hashes, mix64
from tillworks.llm.packets import RecordCodec, concat_packets
from tillworks.llm.suffix_array import count_sources_per_window, build_suffix_array
from tillworks.llm.tasks import slice_batches
from tillworks.llm.words import ALPHANUMERIC, NOT_WHITE_SPACE, Words

no_deadline = settings(deadline=None)


@pytest.mark.parametrize("word_class", [NOT_WHITE_SPACE, ALPHANUMERIC])
@no_deadline
@given(st.lists(st.text("aaaaAZé1_\x00\xa0 \n", max_size=60), min_size=1))
def test_words_are_those_of_the_pattern_and_only_equal_ones_hash_alike(
    word_class, texts
):
    expected = [
        re.findall(f"{word_class}+", text.encode().lower().decode()) for text in texts
    ]
    words = Words.split(pa.array(["cut off", *texts])[1:], word_class)
    flat = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spaced()[0].decode() == " ".join(["", *flat, ""])
    hashes = words.hashes().tolist()
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


@no_deadline
@given(st.sets(st.integers(0, 500)), st.lists(st.integers(0, 500)))
def test_an_index_finds_exactly_its_keys(held, wanted):
    keys = np.sort(mix64(np.array(list(held), np.int64)))
    queries = mix64(np.array(wanted, np.int64))
    places = {key: place for place, key in enumerate(keys)}
    assert KeyIndex.of(keys).find(queries).tolist() == [
        places.get(key, -1) for key in queries
    ]


@no_deadline
@given(
    st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)),
    st.integers(0, 40),
)
def test_crowded_hashes_are_sorted_and_found_too(values, held):
    keys = np.array(values, np.uint64)
    assert keys[argsort_hashes(keys)].tolist() == sorted(values)
    known = sorted(set(values[:held]))
    expected = [known.index(value) if value in known else -1 for value in values]
    assert KeyIndex.of(np.array(known, np.uint64)).find(keys).tolist() == expected


@no_deadline
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80))
def test_suffixes_are_sorted_and_shared_substrings_counted_by_source(tokens):
    places = range(len(tokens))
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        places, key=lambda at: tokens[at:]
    )
    expected = [
        len({to // 10 for to in places if tokens[to : to + 3] == tokens[at : at + 3]})
        for at in places
    ]
    assert (
        count_sources_per_window(np.array(tokens), np.array(places) // 10, 3).tolist()
        == expected
    )


def test_packets_lose_no_record_and_keep_a_key_in_one_bucket():
    pairs = RecordCodec("pairs", (np.int64, np.float64))
    singles = RecordCodec("singles", (np.int32,))
    keys = np.arange(1_000) % 77 - 5
    values = np.arange(1_000) / 4
    packed = concat_packets(
        pairs.pack(9, keys, values), singles.pack(9, keys[:0]), singles.pack(9, keys)
    )
    packets = pa.table(packed, ["bucket", "kind", "columns"])
    assert sorted(zip(*pairs.unpack(packets))) == sorted(zip(keys, values))
    assert (
        sum(
            len(set(pairs.unpack(packets.slice(at, 1))[0]))
            for at in range(len(packets))
        )
        == 77
    )


def test_slices_hold_whole_rows_and_end_with_the_row_that_fills_them():
    texts = ["a" * 40, "b" * 40, "c" * 500, None, "d"]
    pieces = [
        piece.to_pylist()
        for (piece,) in slice_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert pieces == [texts[:3], texts[3:]]
