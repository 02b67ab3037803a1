"""The parts of the corpus queries that can be expressed in DuckDB SQL."""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT row, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row, phrase) > 1),
covered AS (
    SELECT row, count(DISTINCT place + step) AS total
    FROM repeated, range(3) steps(step) GROUP BY row)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(total, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)"""

ANCHOR_PHRASES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
found AS (
    SELECT row, place, CASE
        WHEN (word, lead(word) OVER own) = ('cc', 'by') THEN 'cc-by'
        ELSE CASE concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own)
            WHEN 'general public license' THEN 'gpl' WHEN 'all rights reserved' THEN 'reserved' END
        END AS label
    FROM placed WINDOW own AS (PARTITION BY row ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (row) GROUP BY row, doc_id, n_words"""
