"""BPE encoding and decoding, with a precomputed lexicon to encode a corpus's frequent words.

The most frequent words are encoded once and compiled into a transducer (`lexicon`), which each executor
fetches once and memory-maps. Other words are encoded on the fly (`vocabulary`), so the ids match the
`tokenizers` library regardless of the lexicon's contents. Texts are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.filesystem import Folder
from tillworks.llm.arrays import to_list_array, lengths_to_offsets
from tillworks.llm.lexicon import Lexicon, compile_lexicon, concat_list_groups
from tillworks.llm.tasks import WIDE_SLICE_BYTES, annotate, scan, whole_text
from tillworks.llm.vocabulary import Vocabulary
from tillworks.scratch import new_scratch_path

LEXICON_WORDS = 100_000
# Together with the word count limit, this bounds the size of a lexicon.
_MAX_LEXICON_WORD_LENGTH = 64
# Larger slices re-encode fewer words, but each slice needs twenty times its size in memory.
_ENCODING_SLICE_BYTES = 1 << 20


def build_lexicon(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    max_words: int = LEXICON_WORDS,
) -> str:
    """Compile the most frequent words in `text` into a new lexicon file and return its path.

    The file is written to `folder`, which defaults to the application's shared scratch directory.
    """

    def count_words(texts: pa.Array) -> Sequence:
        return pc.value_counts(pc.ascii_split_whitespace(texts).flatten()).flatten()

    top_words = (
        scan(
            documents.select(whole_text()),
            count_words,
            "word string, count long",
            WIDE_SLICE_BYTES,
        )
        .filter(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
    )
    words = top_words.toArrow()["word"].to_pylist()
    compiled = compile_lexicon(zip(words, vocabulary.encode_words(words).to_pylist()))
    output_dir = Folder(
        documents.sparkSession,
        folder or new_scratch_path(documents.sparkSession, "lexicon"),
    )
    filename = f"lexicon-{uuid.uuid4().hex}.arrow"
    output_dir.create(filename, compiled)
    return f"{output_dir.path}/{filename}"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, lexicon_path: str
) -> DataFrame:
    """Add the token `ids` for each full `text`, replacing any column with that name.

    No special tokens are added, but any that appear in the text map to their ids. Null or blank text has no
    ids. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    documents.sparkSession.sparkContext.addFile(lexicon_path)
    batch_fn = partial(_encode, vocabulary, lexicon_path.rpartition("/")[2])
    return annotate(
        documents, [whole_text()], batch_fn, "ids array<int>", _ENCODING_SLICE_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the space-separated tokens for `ids`, replacing any column with that name.

    This matches `tokenizers` when no decoder is configured: end-of-word markers and byte-level characters
    are left as they appear in the vocabulary. Null and out-of-range ids are skipped.
    """
    return annotate(
        encoded, [F.col("ids")], partial(_decode, vocabulary.tokens), "decoded string"
    )


def _encode(vocabulary: Vocabulary, lexicon_name: str, texts: pa.Array) -> Sequence:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    in_lexicon, lexicon_ids = Lexicon.open(SparkFiles.get(lexicon_name)).look_up(
        dict_encoded.dictionary
    )
    fallback_ids = vocabulary.encode_words(
        dict_encoded.dictionary.filter(~in_lexicon).to_pylist()
    )
    indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
        indices[dict_encoded.indices.to_numpy()]
    )
    return [concat_list_groups(ids, words.offsets.to_numpy())]


def _decode(tokens: pa.Array, ids: pa.Array) -> Sequence:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_strings = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    valid_prefix_counts = lengths_to_offsets(
        token_strings.is_valid().to_numpy(zero_copy_only=False)
    )
    return [
        pc.binary_join(
            to_list_array(token_strings.drop_null(), valid_prefix_counts[offsets]), " "
        )
    ]
