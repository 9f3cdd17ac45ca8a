import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples
from tillworks.llm import queries, queries_sql
from tillworks.llm.fm_index import FmIndex
from tillworks.llm.substrings import RepeatOptions, remove_repeats

NUMBERED_TEXTS = st.lists(
    st.tuples(st.integers(-2, 5), st.text("aaabc", min_size=1, max_size=130)),
    min_size=1,
)


def to_word_arrays(texts):
    return pa.array(map(list, texts), pa.list_(pa.string()))


def reference_substring_dedup(rows, ngram_size):
    """Return (doc_id, n_words, n_removed, kept_text) per row, deduplicating with a dictionary of all n-grams."""
    tokenized_rows = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, *_ in rows
    ]
    first_doc_by_ngram, results = {}, []
    for doc_id, words in sorted(
        tokenized_rows, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed_positions = set()
        for start in range(0 if doc_id is None else len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + ngram_size))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


@settings(deadline=None, max_examples=60)
@given(NUMBERED_TEXTS, NUMBERED_TEXTS, st.sampled_from([1, 3, 7, 1_000]))
def test_matching_statistics_agree_with_brute_force(
    indexed_rows, extra_rows, max_length
):
    query_rows = [
        *extra_rows,
        *(
            (source_id + 1, f"{text}?{text * 3}")
            for source_id, text in indexed_rows[:2]
        ),
    ]
    source_ids, passages = zip(*indexed_rows)
    id_limits, texts = zip(*query_rows)
    actual = FmIndex(
        to_word_arrays(passages), np.array(source_ids)
    ).matching_statistics(to_word_arrays(texts), id_limits, max_length)
    expected = []
    for id_limit, text in query_rows:
        earlier_text = "|".join(
            passage for source_id, passage in indexed_rows if source_id < id_limit
        )
        start = 0
        for stop in range(1, len(text) + 1):
            while text[start:stop] not in earlier_text:
                start += 1
            expected.append(min(stop - start, max_length))
    assert actual.tolist() == expected


def test_fm_index_is_smaller_than_text_and_suffix_array():
    texts = [generate_text(i, 2_000) for i in range(30)]
    index = FmIndex(pa.array(map(str.split, texts)), np.arange(len(texts)))
    assert index.nbytes < 3 * 30 * 2_000 < sum(map(len, texts))


@pytest.mark.parametrize("tables", ["odd_corpus", "small_tables"])
def test_removed_words_match_sql_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        data_dir,
        queries_sql.REPEATED_PASSAGES,
    )


@pytest.mark.parametrize(
    "shard_words", [400_000, 1_500], ids=["whole homes", "divided homes"]
)
def test_dedup_matches_reference_on_near_duplicates_quotes_and_edge_cases(
    spark, shard_words
):
    rng = random.Random(3)
    original_words = generate_text("original", 80).split()
    notice = generate_text("notice", 9)
    near_duplicates = [
        " ".join(
            rng.choice([word] * 20 + ["x", word.upper()]) for word in original_words
        )
        for _ in range(150)
    ]
    texts_with_notice = [
        f"{generate_text(i, i % 7)}\n{notice}\t {generate_text(-i, i % 5)}"
        for i in range(200)
    ]
    texts = [
        *near_duplicates,
        *texts_with_notice,
        "la " * 40,
        "la " * 9,
        f"{generate_text('own', 8)} " * 3,
    ]
    rows = [*zip(rng.sample(range(1_000), len(texts)), texts), *EDGE_CASE_ROWS]
    rows += [
        (None, notice),
        (2_000, near_duplicates[0]),
        (2_000, generate_text("shared id", 9)),
        (2_000, generate_text("shared id", 12)),
    ]
    rows += [(2**63 - 2, " ".join(f"ber{i}gen" for i in range(4_000, 4_100)))]
    conflicting_columns_df = documents(spark, rows).selectExpr(
        "*", "'mine' AS removed_spans", "'mine' AS digest", "1 AS kept_text"
    )
    deduplicated_df = remove_repeats(
        conflicting_columns_df, RepeatOptions(min_words=6, shard_words=shard_words)
    ).filter("digest = 'mine'")
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text").collect(),
        reference_substring_dedup(rows, 6),
    )


def test_merges_adjacent_spans_and_handles_empty_input(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "d e f"), (3, "x a b c d e f y  a b\nc")]
    )
    deduplicated_df = remove_repeats(docs_df, RepeatOptions(min_words=3)).filter(
        "n_removed > 0"
    )
    assert collect_tuples(deduplicated_df, "removed_spans", "kept_text") == [
        ([(1, 7), (8, 11)], "x y")
    ]
    assert remove_repeats(documents(spark, [])).isEmpty()
