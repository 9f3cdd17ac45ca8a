import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_tuples
from tillworks.llm import alignment, merge_path, queries
from tillworks.llm.token_bytes import JointEncoder, load_tokenizer

# Synthetic texts covering special tokens, byte fallback, whitespace variants and tokenizer B's space marker.
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <s> </s> <unk> <0x41>",
    "  two  spaces\n\n and\ttabs \r\n ",
    "it's I'LL 'd 3.14 é🙂日本語",
    f"wide\xa0 \xa0  {chr(0x3000)} \x85 \x1c  spaces",
    f"piece{chr(0x2581)}space",
    " ",
]
CHARACTERS = st.sampled_from(f"     \n\r\t'sé1.\xa0\x85{chr(0x2003)}") | st.characters(
    codec="utf-8"
)


class ReferenceAligner:
    """Reference implementation that encodes full texts with both libraries and aligns tokens by byte offset."""

    def __init__(self):
        a_path, b_path = (
            os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in queries.ALIGNED_TOKENIZER_FILES
        )
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True

    def ids(self, text):
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self.b_bytes, b_ids)) != f" {text}".encode():
            return [], []
        return self.a.encode(f" {text}", add_special_tokens=False).ids, b_ids

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        if re.fullmatch("<0x..>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(chr(0x2581), " ").encode()

    def groups(self, text):
        a_ids, b_ids = self.ids(text)
        a_ends = dict(
            zip(
                accumulate(len(self.a.id_to_token(token_id)) for token_id in a_ids),
                a_ids,
            )
        )
        b_ends = dict(
            zip(accumulate(len(self.b_bytes(token_id)) for token_id in b_ids), b_ids)
        )
        groups = [([], [])]
        for end in sorted(a_ends.keys() | b_ends.keys()):
            for token_ids, ends in zip(groups[-1], (a_ends, b_ends)):
                token_ids += [ends[end]] if end in ends else []
            if end in a_ends and end in b_ends:
                groups.append(([], []))
        return groups[:-1]


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def forgetful_encoder():
    return JointEncoder(queries.load_default_tokenizers(), memory_bytes=300)


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_overlaps_match_sequential_merge_for_any_chunk_size(
    a_offsets, b_offsets, chunk_size
):
    a_ends, b_ends = (sorted(offsets | {61}) for offsets in (a_offsets, b_offsets))
    result = merge_path.overlaps(np.array(a_ends), np.array(b_ends), chunk_size)
    assert list(zip(result.ends, result.a, result.b, result.groups)) == [
        (
            end,
            *(
                sum(offset < end for offset in offsets)
                for offsets in (a_offsets, b_offsets, a_offsets & b_offsets)
            ),
        )
        for end in sorted({*a_ends, *b_ends})
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(CHARACTERS).map("".join), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(plain, forgetful_encoder, texts):
    encodings = forgetful_encoder.encode(pa.array(texts))
    assert list(zip(*(ids.to_pylist() for ids in encodings))) == list(
        map(plain.ids, texts)
    )


def test_alignment_report_matches_reference(spark, tiny_tables, tmp_path, plain):
    sample = collect_tuples(
        queries.read_table(spark, tiny_tables, "documents"), "doc_id", "text"
    )
    rows = [*sample, *EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 1_000)]
    documents(spark, rows).selectExpr(
        "*", "'mine' AS links", "'mine' AS n_a"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [(doc_id, plain.groups(text)) for doc_id, text, *_ in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    expected = []
    for doc_id, groups in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_top_links = sum(
            link_counts[a[-1], b[-1]] == max_count_by_b_id[b[-1]] for a, b in groups
        )
        total_count = sum(link_counts[a[-1], b[-1]] for a, b in groups)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(groups),
                num_top_links,
                total_count,
                digest,
            )
        )
    assert_same_rows(queries.token_alignments(spark, str(tmp_path)).collect(), expected)


def test_group_and_overlap_offsets_are_relative_to_each_document(spark, plain):
    texts = ["Hello", None, "in 2024!"]
    df = alignment.align(
        documents(spark, list(enumerate(texts))).coalesce(1),
        *queries.load_default_tokenizers(),
    )
    assert collect_tuples(df, "doc_id", "a_ids", "b_ids") == [
        (i, *plain.ids(text)) for i, text in enumerate(texts)
    ]
    # Tokenizer A encodes " 2024" as one token; B emits one token for the space and one per digit.
    assert collect_tuples(df, "doc_id", "groups", "overlaps") == [
        (0, [(1, 1, 6)], [(0, 0, 6)]),
        (1, [], []),
        (
            2,
            [(1, 1, 3), (2, 6, 8), (3, 7, 9)],
            [(0, 0, 3), *((1, b, 1) for b in range(1, 6)), (2, 6, 1)],
        ),
    ]


def test_empty_input_returns_no_alignments(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignments(spark, str(tmp_path)).isEmpty()


def test_rejects_tokenizer_that_drops_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
        )
