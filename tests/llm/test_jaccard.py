import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, whitespace_tokenize
from tests.support import assert_matches_sql, collect_tuples
from tillworks.llm import jaccard, queries, queries_sql
from tillworks.llm.jaccard import JoinOptions


def brute_force_jaccard_join(rows, options):
    shingles = {doc_id: set() for doc_id, *_ in rows if doc_id is not None}
    for doc_id, text, *_ in rows:
        words, width = whitespace_tokenize(text), options.shingle_words
        if words and doc_id is not None:
            shingles[doc_id] |= {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
            }
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= options.min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_corpus():
    """Build a large cluster of exact and near duplicates, a chain, pairs at the threshold and short similar texts."""
    rng = random.Random(1)
    base_words = [f"w{i}" for i in range(400)]
    texts = [base_words[:90]] * 40
    for _ in range(150):
        edited = base_words[:90]
        for position in rng.sample(range(90), rng.randint(1, 3)):
            edited[position] = f"edit{rng.randrange(8)}"
        texts.append(edited)
    texts += [base_words[start : start + 60] for start in range(100, 300, 5)]
    texts += [
        list("abcdefghi"),
        list("abcdefgh"),
        list("abcdefg"),
        ["A", "b"],
        ["a", "B"],
        ["a"],
    ]
    texts += [rng.choices("xy", k=rng.randint(4, 24)) for _ in range(250)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (3, "a second text with this id"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "options",
    [
        JoinOptions(block_sets=16),
        JoinOptions(block_sets=16, boundary=99),
        JoinOptions(shingle_words=3, min_percent=60, block_tokens=2_000, boundary=6),
    ],
    ids=["boundary by cost", "only subsets", "another similarity"],
)
def test_link_counts_and_components_match_brute_force(spark, narrow_slices, options):
    rows = make_near_duplicate_corpus()
    assert collect_tuples(
        jaccard.near_duplicates(documents(spark, rows), options)
    ) == brute_force_jaccard_join(rows, options)


def test_skipping_link_counts_finds_same_components_with_fewer_block_pairs(
    spark, monkeypatch
):
    rng, cluster_rows = random.Random(2), []
    for i in range(700):
        words = [f"c{position}" for position in range(300)]
        for position in rng.sample(range(300), 2):
            words[position] = f"own{i}"
        cluster_rows.append((1_000 + i, " ".join(words)))
    rows = make_near_duplicate_corpus() + cluster_rows
    options = JoinOptions(block_sets=8)
    search_spy = Mock(wraps=jaccard._search)
    monkeypatch.setattr(jaccard, "_search", search_spy)
    actual = collect_tuples(
        jaccard.near_duplicates(documents(spark, rows), options, count_links=False)
    )
    assert actual == [row[:3] for row in brute_force_jaccard_join(rows, options)]

    def count_cluster_block_pairs(blocks_df, pairs_df, _):
        return (
            pairs_df.join(blocks_df.filter("set_id >= 1000"), "block")
            .select("block", "other_block")
            .distinct()
            .count()
        )

    num_blocks = len(cluster_rows) / options.block_sets
    assert (
        sum(count_cluster_block_pairs(*call.args) for call in search_spy.call_args_list)
        < num_blocks * num_blocks / 8
    )


def test_duplicate_groups_match_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.duplicate_groups(spark, small_tables),
        small_tables,
        queries_sql.DUPLICATE_GROUPS,
    )


def test_link_counts_match_reference_sql(spark, small_tables):
    result_df = jaccard.near_duplicates(
        queries.read_table(spark, small_tables, "documents")
    )
    assert_matches_sql(result_df, small_tables, queries_sql.DUPLICATE_LINKS)


def test_empty_input_returns_no_groups(spark):
    assert jaccard.near_duplicates(documents(spark, [])).isEmpty()


def test_boundary_selects_subsets_when_tokens_are_frequent_but_pairs_are_rare(spark):
    low_overlap_rows = [
        ([i % 20, 100 + i // 20, 200 + (i + i // 20) % 20], 3 * 20) for i in range(400)
    ]
    identical_rows = [(list(range(300, 308)), 8 * 50)] * 50
    prefixes_df = spark.createDataFrame(
        low_overlap_rows + identical_rows, "prefix array<long>, scan_cost long"
    ).coalesce(1)
    assert jaccard.choose_boundary(prefixes_df) == 3


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    df = documents(
        spark,
        [(7, "A b"), (5, "a\tB"), (5, "a\tB"), (1, None), (2, None), (None, "a b")],
    )
    deduped_df = jaccard.drop_near_duplicates(
        df.selectExpr("*", "'mine' AS row", "'too' AS component_id")
    )
    assert collect_tuples(deduped_df, "doc_id", "row", "component_id") == [
        (doc_id, "mine", "too") for doc_id in (None, 1, 2, 5)
    ]


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError, match="above 50"):
        JoinOptions(min_percent=50)
