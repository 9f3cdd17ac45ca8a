"""Tests for license detection. Notices and SPDX tags outside the sample tables are synthetic."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, collect_tuples
from tillworks.llm import queries, queries_sql
from tillworks.llm.license_terms import MalformedExpression, UsageLevel, evaluate
from tillworks.llm.licenses import scan_licenses


@pytest.mark.parametrize("tables", ["odd_corpus", "small_tables"])
def test_license_notices_match_sql_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    notices_df = queries.document_licenses(spark, data_dir).drop(
        "labels", "score", "allowed_use"
    )
    assert_matches_sql(notices_df, data_dir, queries_sql.BASE_LICENSE_NOTICES)


@pytest.mark.parametrize(
    ("text", "expression", "use"),
    [
        (
            "mit or gpl-3.0+ and cc-by-nc-4.0",
            "mit OR gpl-3.0+ AND cc-by-nc-4.0",
            UsageLevel.PERMISSIVE,
        ),
        (
            "(mit or gpl-3.0+) and cc-by-nc-4.0",
            "(mit OR gpl-3.0+) AND cc-by-nc-4.0",
            UsageLevel.NON_COMMERCIAL,
        ),
        (
            "mit and gpl-2.0-only with an-exception",
            "mit AND gpl-2.0-only WITH an-exception",
            UsageLevel.WEAK_COPYLEFT,
        ),
        ("((licenseref-own)) */ or mit", "licenseref-own", UsageLevel.UNKNOWN),
        ("cc0-1.0.\nand gpl-2.0", "cc0-1.0", UsageLevel.PUBLIC_DOMAIN),
        pytest.param(
            "(" * 50_000 + "isc" + ")" * 50_000,
            "isc",
            UsageLevel.PERMISSIVE,
            id="deeply nested",
        ),
    ],
)
def test_operator_precedence_is_with_then_and_then_or(text, expression, use):
    terms = evaluate(text)
    assert (terms.expression, terms.use) == (expression, use)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "or mit",
        "mit and",
        "(mit or isc",
        "()",
        "(a or b) with c",
        "a with b with c",
    ],
)
def test_malformed_expression_raises(text):
    with pytest.raises(MalformedExpression):
        evaluate(text)


def test_allowed_use_is_most_restrictive_across_tags_and_notices(spark):
    texts = [
        "é // SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-or-later)\nand more",
        "SPDX-License-Identifier: MIT AND",
        "Released under the MIT License. All rights reserved. All rights reserved.",
    ]
    licenses_df = scan_licenses(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    assert collect_tuples(
        licenses_df.filter("size(notices) > 0"),
        "doc_id",
        "notices.word",
        "labels",
        "allowed_use",
        "score",
    ) == [
        (0, [1], ["apache-2", "gpl-3"], "permissive", 1),
        (1, [0], [], "unknown", 0),
        (2, [1, 5, 8], ["all-rights-reserved", "mit"], "reserved", 15 / 16),
    ]
    unlicensed_rows = collect_tuples(
        licenses_df.filter("size(notices) = 0"), "labels", "allowed_use", "score"
    )
    assert unlicensed_rows == [([], None, 0)] * len(EDGE_CASE_ROWS)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_finds_all_overlapping_phrases(spark):
    licenses_df = scan_licenses(
        documents(spark, [(1, "a a a b")]), {"a a": "one", "a a b": "two", "a b": "two"}
    )
    assert collect_tuples(licenses_df, "notices.word", "labels") == [
        ([0, 1, 1, 2], ["one", "two"])
    ]
