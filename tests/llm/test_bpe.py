import hashlib
import os
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_tuples
from tillworks.llm import bpe, queries
from tillworks.llm.lexicon import Lexicon, compile_lexicon
from tillworks.llm.vocabulary import Vocabulary

FRAGMENTS = [
    "the",
    "ing",
    "'s",
    "'LL",
    "<|endoftext|>",
    "e\N{COMBINING ACUTE ACCENT}",
    *"AéİΣß½7!日\xa0\N{EM SPACE}",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def compile_and_open_lexicon(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries.items()))
    return Lexicon.open(str(tmp_path / "lexicon"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("tables", ["odd_corpus", "tiny_tables"])
def test_encode_and_decode_match_tokenizers_library(request, spark, library, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_tuples(queries.document_tokens(spark, data_dir)) == expected


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8", min_codepoint=33)
        ).map("".join)
    )
)
def test_unseen_word_encoding_matches_tokenizers_library(vocabulary, library, words):
    words = [*words, "".join(words) * 3, "thering" * len(words)]
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert vocabulary.encode_words(words).to_pylist() == expected


def test_empty_lexicon_does_not_change_token_ids(spark, vocabulary, library):
    lexicon = bpe.build_lexicon(documents(spark, []), vocabulary)
    encoded = bpe.encode(
        documents(spark, EDGE_CASE_ROWS), vocabulary, lexicon
    ).collect()
    assert [row.ids for row in encoded] == [
        library.encode(text or "").ids for _, text, _ in EDGE_CASE_ROWS
    ]
    assert bpe.encode(documents(spark, []), vocabulary, lexicon).isEmpty()


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([320, None, -1, 10**6, 49_407],)], "ids array<int>"
    ).coalesce(1)
    assert collect_tuples(bpe.decode(df, vocabulary), "decoded") == [
        ("",),
        ("a</w> <|endoftext|>",),
    ]


def test_lexicon_lookup_finds_only_exact_matches(tmp_path):
    entries = {"": [], "a": [1], "ab": [1, 2], "abc": [3], "bé": [4, 2], "b\x00": [4]}
    lookup_words = ["abc", "abcd", "", "b", "bé", "a", "ab", "b\x00", "z"]
    found_mask, ids = compile_and_open_lexicon(tmp_path, entries).look_up(
        pa.array(lookup_words)
    )
    assert found_mask.tolist() == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [
        entries[word] for word in lookup_words if word in entries
    ]


def test_lexicon_shares_suffixes_and_loads_zero_copy(tmp_path):
    stems = dict(zip("abcdefgh", range(8)))
    suffixes = {"ing": 20, "ed": 21}
    lexicon = compile_and_open_lexicon(
        tmp_path,
        {
            stem + suffix: [stems[stem], suffixes[suffix]]
            for stem, suffix in product(stems, suffixes)
        },
    )
    assert len(lexicon.keys) == len(stems) + len("ing") + len("ed") + 1
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
