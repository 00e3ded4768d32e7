"""DuckDB SQL equivalent of the line quality rules, with default thresholds, over the `documents` table."""

from seriesflow.llm.quality_rules import BOILERPLATE_PHRASES, NAVIGATION_PHRASES

LINE_QUALITY_RULES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^[:space:]]+') AS words
    FROM documents
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc ORDER BY place)
), repeated_windows AS (
    SELECT doc, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, three) > 1
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS repeated
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY doc
), lines AS (
    SELECT doc, line, regexp_matches(line, '[^[:space:]]') AS worded,
        CASE
            WHEN NOT worded THEN NULL
            WHEN len(regexp_split_to_array(line, '[[:space:]][|»›·•>/][[:space:]]')) >= greatest(3, length(line) / 30)
                OR length(line) <= 30 AND regexp_matches(line, '(?i)^\W*({"|".join(NAVIGATION_PHRASES)})\b')
                THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(line, '(?i)\b({"|".join(BOILERPLATE_PHRASES)})\b')
                THEN 'boilerplate'
            WHEN NOT regexp_matches(right(line, 160), '[.!?…؟।]["''”’»)\]]*([[:space:]]|$)|[。！？]')
                OR len(regexp_extract_all(line, '[!?#*$%&|<>~^=_]')) > greatest(3, length(line) * 0.15::DOUBLE)
                THEN 'punctuation'
        END AS failed
    FROM (SELECT doc, unnest(string_split(body, chr(10))) AS line FROM texts)
), cleaning AS (
    SELECT doc,
        count(*) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        sum(if(failed IS NULL, 0, length(line))) / greatest(sum(length(line)), 1) AS lost_share
    FROM lines
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[[:space:]]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.25 AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM texts JOIN cleaning USING (doc) LEFT JOIN repeats USING (doc)
"""
