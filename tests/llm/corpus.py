"""Synthetic test documents: generated text in artificial languages, plus edge-case rows."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ö ber gen lö wer".split(),
    "cc": "да не ло ми ру".split(),
}

# Null, empty and blank texts, no letters, a null id, a duplicate row, a very long word and a very long text.
EDGE_CASE_ROWS = [
    (-1, None, "aa"),
    (-2, "", None),
    (-3, " \t\r\n\x0b\x0c", "bb"),
    (-4, "12 + 34 = \x00 🙂", None),
    (None, "kaki tuna nika tati kuna", "aa"),
    (-5, "Kita NANI\xa0kuta", "aa"),
    (-5, "Kita NANI\xa0kuta", "aa"),
    (-(2**63), "kata" * 30_000, "aa"),
    (2**63 - 1, " ".join(f"ber{i % 5_000}gen" for i in range(120_000)), "bb"),
]


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang]) tuples, coalesced to two partitions."""
    return spark.createDataFrame(
        [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def whitespace_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
