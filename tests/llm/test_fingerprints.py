import random
from os.path import commonprefix

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples
from tillworks.llm import fingerprints


def test_span_equality_and_common_extension_match_string_comparison(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices("a\x00🙂", [8, 1, 1], k=rng.randrange(25)))

    rows = [
        (random_text(), random_text(), *(rng.randrange(-1, 14) for _ in range(3)))
        for _ in range(2_000)
    ]
    rows += [(None, "a", 0, 0, 0), ("a", "a", None, 0, 1)]
    pairs_df = spark.createDataFrame(
        rows, "a string, b string, i int, j int, n int"
    ).coalesce(2)
    args = "a", "b", F.col("i"), F.col("j")
    result_df = fingerprints.with_common_extension(
        fingerprints.with_span_equality(pairs_df, *args, F.col("n")), *args
    )
    for a, b, i, j, n, is_equal, backward_length, forward_length in result_df.collect():
        a, in_bounds = a or "", i is not None and 0 <= i <= len(
            a or ""
        ) and 0 <= j <= len(b)
        assert is_equal == (
            in_bounds
            and 0 <= n <= min(len(a) - i, len(b) - j)
            and a[i : i + n] == b[j : j + n]
        )
        assert forward_length == in_bounds * len(commonprefix([a[i:], b[j:]]))
        assert backward_length == in_bounds * len(
            commonprefix([a[:i][::-1], b[:j][::-1]])
        )


def test_only_equal_texts_have_equal_fingerprints(spark):
    # These two strings collide under any polynomial hash modulo 2^64.
    thue_morse = [
        "".join(letters[i.bit_count() % 2] for i in range(4_096))
        for letters in ("ab", "ba")
    ]
    df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *enumerate([*thue_morse, "\x00", "\x00\x00", EDGE_CASE_ROWS[-1][1]]),
        ],
    )
    fingerprinted_df = fingerprints.with_fingerprint(
        df.withColumn("fingerprint", F.lit(1))
    )
    actual = collect_tuples(fingerprinted_df.fillna(""), "text", "fingerprint")
    texts, hashes = zip(*actual)
    assert len(actual) == len(EDGE_CASE_ROWS) + 5 and len(set(actual)) == len(
        set(texts)
    ) == len(set(hashes))
    assert fingerprints.with_fingerprint(documents(spark, [])).isEmpty()


def test_similarity_is_common_prefix_and_suffix_over_max_length(spark):
    expected = {
        ("abcdef", "abcdXY"): (4, 0, 4 / 6),
        ("abXef", "abYYYef"): (2, 2, 4 / 7),
        ("aa", "aaaa"): (2, 0, 0.5),
    }
    expected |= {
        ("same", "same"): (4, 0, 1),
        (None, ""): (0, 0, 1),
        ("a", None): (0, 0, 0),
    }
    pairs_df = spark.createDataFrame(list(expected), "old string, new string").coalesce(
        1
    )
    results = fingerprints.compare_versions(pairs_df, "old", ["new"]).collect()
    assert {(row.old, row.new): row.new_match[1:] for row in results} == expected
    assert all(
        (row.fingerprint == row.new_match.fingerprint) == (row.new_match.likeness == 1)
        for row in results
    )


def test_similarity_includes_matching_spans_between_edits(spark):
    first = generate_text(1, 100)[:200]
    second = generate_text(2, 100, "cc")[:200]
    expected = {
        (f"1X{first}X{second}X2", f"1YY{first}Y{second}YYY2"): 402 / 408,
        (f"X{first}X{second}X", f"Y{second}Y{first}Y"): 400 / 403,
        (f"X{first}X{first}X{second}X", f"Y{first}Y{second}Y{second}Y"): 400 / 604,
        (f"X{first}X", f"Y{second}Y"): 0,
    }
    pairs_df = spark.createDataFrame(list(expected), "old string, new string").coalesce(
        1
    )
    results = fingerprints.compare_versions(pairs_df, "old", ["new"]).collect()
    assert {(row.old, row.new): row.new_match.likeness for row in results} == expected
