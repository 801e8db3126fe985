"""DuckDB reference queries for the exact reports, without hashing, prefiltering or partitioning.

The queries compare full strings across all pairs, so they suit small corpora with unique IDs.
"""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LINES = """
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
"""


def _shingles_sql(table: str, key: str, words: str, width: int) -> str:
    """Build a query for the distinct shingles of each text, with their count as ``size``."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
            SELECT DISTINCT {key}, shingle FROM (
                SELECT {key}, place, n, string_agg(word, ' ') OVER (
                    PARTITION BY {key} ORDER BY place
                    ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
                ) AS shingle
                FROM (
                    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                        len(words) AS n
                    FROM (SELECT {key}, {words} AS words FROM {table})
                )
            ) WHERE place <= greatest(1, n - {width - 1})
        )
    """


# Tokenize into alphanumeric runs, treating each kana or CJK ideograph as a separate token.
_BARE_WORDS = r"""regexp_extract_all(
    regexp_replace(lower(text), '([\x{3040}-\x{9FFF}])', ' \1 ', 'g'),
    '[\p{L}\p{M}\p{N}\x{3040}-\x{9FFF}]+'
)"""
_LOWER_WORDS = f"regexp_extract_all(translate(text, {_ASCII_LOWER}), {_WORD})"

BENCHMARK_LEAKS = f"""
WITH held AS ({_shingles_sql("documents", "doc_id", _BARE_WORDS, 5)}),
wanted AS ({_shingles_sql("benchmark", "item_id", _BARE_WORDS, 5)})
SELECT doc_id, item_id, wanted.size AS n_item_shingles, count(*) AS n_shared,
    count(*) / wanted.size AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, wanted.size
HAVING 100 * count(*) >= 80 * wanted.size
"""

REPEATED_LINES = rf"""
WITH keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}
    ) AS key
    FROM ({_LINES})
), recurring AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN recurring USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS ({_shingles_sql("documents", "doc_id", _LOWER_WORDS, 4)}),
links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sets own JOIN sets other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id
"""

RULE_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS words
    FROM documents
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (
        SELECT * FROM windows WHERE triple IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ), range(3) steps(step)
    GROUP BY doc_id
), filled AS (
    SELECT *, len(words) AS size,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT *, regexp_extract_all(line, {_WORD}) AS words FROM ({_LINES}))
    WHERE len(words) > 0
), judged AS (
    SELECT doc_id, line, size,
        holders > 50 OR (holders > 4 AND 100 * holders > on_host) AS boilerplate
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders FROM filled
    ) counted
    JOIN (SELECT source, count(*) AS on_host FROM documents GROUP BY source) hosts
        ON counted.source IS NOT DISTINCT FROM hosts.source
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again,
        count(*) FILTER (boilerplate) AS lost_lines,
        (sum(size) FILTER (boilerplate))::BIGINT AS lost_words
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        coalesce(again, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND 100 * n_removed_words <= 60 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""
