"""DuckDB SQL for the model-independent columns of the corpus queries, run against a ``documents`` view."""

from airlens.llm.columns import WORD
from airlens.llm.fingerprints import PARAGRAPH_PATTERN

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _crc32_sql(text_expr: str) -> str:
    """Build SQL for a bitwise CRC-32 of the UTF-8 bytes. The constants are the reversed polynomial and 0xFFFFFFFF."""
    return f"""xor(4294967295, list_reduce(
        [4294967295] || flatten([
            [('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR pair IN regexp_extract_all(hex({text_expr}), '..')
        ]),
        lambda state, byte: xor(xor(state, byte) >> 1, (xor(state, byte) & 1) * 3988292384)
    ))"""


UNIGRAM_SCORES_SQL = f"""
WITH folds AS MATERIALIZED (SELECT doc_id, text, {_crc32_sql("doc_id::VARCHAR")} % 7 = 2 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest({_WORDS_SQL.format(_LOWER_CASE_SQL)} || [' ']) AS token FROM folds),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

TEXT_METRICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("body")} AS words, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

TEXT_SIZES_SQL = f"""
SELECT doc_id, strlen(body) + 1 AS size, {_crc32_sql("body")} AS text_crc32
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, regexp_replace({_LOWER_CASE_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM placed),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS goes FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Requires a ``versions`` view with non-null ``doc_id``, ``text``, ``edited_text`` and ``next_text`` columns.
VERSION_SIMILARITY_SQL = rf"""
WITH split AS (
    SELECT *, [
        list_distinct([part FOR part IN regexp_extract_all(version, '{PARAGRAPH_PATTERN}') IF regexp_matches(part, '{WORD}')])
        FOR version IN [text, edited_text, next_text]
    ] AS sets
    FROM versions
),
compared AS (
    SELECT *, [
        coalesce(len(list_intersect(sets[1], other)) / nullif(len(list_distinct(sets[1] || other)), 0), 1)
        FOR other IN sets
    ] AS likeness
    FROM split
)
SELECT doc_id, length(text) AS n_chars, sha256(edited_text) AS edited_sha256,
       likeness[2] AS near_edited, likeness[3] AS near_next
FROM compared
"""
