"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_positions_sql(
    table: str,
    key: str,
    pattern: str,
    window_size: int,
    text_expr: str = _LOWERCASE_TEXT_SQL,
) -> str:
    """Build a per-word subquery: 0-based `place`, the text's `n_words`, and up to `window_size` words in `onward`."""
    return f"""(
    SELECT {key}, place, n_words,
           list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
               AS onward
    FROM (SELECT {key}, number, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM (SELECT {key}, row_number() OVER () AS number, regexp_extract_all({text_expr}, '{pattern}') AS words
                FROM {table})))"""


DUPLICATE_LINKS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(onward, ' ') AS shingle
    FROM {_word_positions_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 5)} WHERE len(onward) = 5 OR place = 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT p.doc_id, other_id
    FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""

DUPLICATE_GROUPS = f"SELECT * EXCLUDE (n_links) FROM ({DUPLICATE_LINKS})"

_WORD_COUNT_CTES = f"""
places AS MATERIALIZED (FROM {_word_positions_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN, 13)}),
counted AS (SELECT doc_id, count(place) AS n_words FROM documents LEFT JOIN places USING (doc_id) GROUP BY 1)"""

BENCHMARK_CONTAMINATION = f"""
WITH {_WORD_COUNT_CTES},
windows AS (
    SELECT item_id::varchar AS item_id, onward AS words, len(onward) AS n
    FROM {_word_positions_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 13)} WHERE len(onward) = 13 OR place = 0),
present AS (
    SELECT doc_id, place, onward[:n] AS words FROM places JOIN (SELECT DISTINCT n FROM windows) ON n <= len(onward)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM present JOIN windows USING (words))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

BASE_LICENSE_NOTICES = f"""
WITH {_WORD_COUNT_CTES},
notices AS (
    SELECT doc_id, place,
           CASE WHEN onward[:4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN onward[:4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN onward[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM places WHERE label IS NOT NULL)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM counted LEFT JOIN notices USING (doc_id) GROUP BY doc_id, n_words"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT doc_id, place, onward[1] AS word,
           len(onward) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY onward) AS is_repeat
    FROM {_word_positions_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 13, "text")}),
words AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM windows)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id"""

_TERM_SQL = f"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_PATTERN}')) AS term"

BENCHMARK_SEARCH = f"""
WITH counted AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL),
postings AS (
    SELECT *, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::bigint AS weight,
           75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // sum(tf) OVER () AS m
    FROM (SELECT *, (SELECT count(DISTINCT doc_id) FROM counted) AS n_docs FROM counted)),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * m)))::bigint AS score
    FROM (SELECT item_id, {_TERM_SQL} FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN postings USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::int AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
