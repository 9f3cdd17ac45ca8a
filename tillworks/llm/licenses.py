"""Scan documents for licence notices and `SPDX-License-Identifier` tags.

One Aho-Corasick automaton matches all phrases in a single pass over each batch slice, regardless of the
separators between words. The expression after a tag is evaluated by `license_terms`. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.license_terms import (
    MalformedExpression,
    LicenseTerms,
    UsageLevel,
    evaluate,
)
from tillworks.llm.tasks import annotate, whole_text
from tillworks.llm.words import ALPHANUMERIC, Words

SPDX_TAG = "spdx license identifier"

# Maps common licence notice phrases, normalized to lowercase words, to their labels.
NOTICES = {
    "under the mit license": "mit",
    "under the terms of the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license v2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3": "gpl-3",
    "gnu general public license as published by the free software foundation": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0-1",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_NOTICES_SCHEMA = """n_words long, notices array<struct<
    word: long, phrase: string, labels: array<string>, expression: string, freedom: int
>>"""


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Annotate each document with the licence information found in its full `text`.

    A-Z are lowercased, and words are split on non-alphanumeric ASCII characters. The new columns are:

    - `n_words`: the word count.
    - `notices`: every phrase or tag match, including overlapping ones, sorted by the zero-based index of
      its first `word`. A tag with a malformed expression has no labels and a null expression.
    - `labels`: the sorted, distinct licence labels.
    - `allowed_use`: the strictest `UsageLevel` among the notices, since all of them apply; null if there are none.
    - `score`: the confidence that the text declares a licence. It is 1 if there is a valid tag, and
      otherwise `1 - 0.25 ** n` for `n` distinct matched phrases.

    A null text has no words. Rows are scanned independently, so duplicates are kept. Existing columns with
    these names are overwritten; all others are preserved. Empty input produces empty output.
    """
    annotated = annotate(
        documents,
        [whole_text()],
        partial(_find_notices, _build_automaton(phrases)),
        _NOTICES_SCHEMA,
    )
    usage_names = F.lit([usage.name.lower() for usage in UsageLevel])
    valid_phrases_expr = "array_distinct(filter(notices, notice -> notice.expression IS NOT NULL).phrase)"
    return annotated.withColumns(
        {
            "labels": F.expr("array_sort(array_distinct(flatten(notices.labels)))"),
            "allowed_use": F.get(usage_names, F.array_min("notices.freedom")),
            "score": F.expr(
                f"if(array_contains({valid_phrases_expr}, '{SPDX_TAG}'), 1, 1 - pow(0.25, size({valid_phrases_expr})))"
            ),
        }
    )


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes decoded as Latin-1. Phrases are space-padded to match only whole words."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, SPDX_TAG: None}.items():
        pattern, _ = Words.split(pa.array([phrase]), ALPHANUMERIC).spaced()
        if not pattern.strip():
            raise ValueError(f"The phrase {phrase!r} has no word.")
        automaton.add_word(
            pattern.decode("latin-1"), (phrase, pattern.count(b" ") - 1, label)
        )
    automaton.make_automaton()
    return automaton


def _find_notices(automaton: ahocorasick.Automaton, texts: pa.Array) -> Sequence:
    words = Words.split(texts, ALPHANUMERIC)
    normalized, space_offsets = words.spaced()
    source = words.data.decode("latin-1")
    notices: list[list[tuple]] = [[] for _ in range(len(texts))]
    for match_end, (phrase, num_words, label) in automaton.iter(
        normalized.decode("latin-1")
    ):
        last_word_index = int(np.searchsorted(space_offsets, match_end)) - 1
        row_index = int(words.owner(last_word_index))
        word_offset = last_word_index + 1 - num_words - int(words.bounds[row_index])
        # Skip matches that start in a previous document.
        if word_offset >= 0:
            notices[row_index].append(
                (
                    word_offset,
                    phrase,
                    *_resolve_notice(label, source, int(words.ends[last_word_index])),
                )
            )
    return words.counts, [sorted(row_notices) for row_notices in notices]


def _resolve_notice(
    label: str | None, source: str, end: int
) -> tuple[list[str], str | None, int]:
    try:
        terms = (
            LicenseTerms.of(label)
            if label
            else evaluate(source, end + (source[end] in ":="))
        )
    except MalformedExpression:
        return [], None, UsageLevel.UNKNOWN.value
    return [label] if label else sorted(terms.labels), terms.expression, terms.use.value
