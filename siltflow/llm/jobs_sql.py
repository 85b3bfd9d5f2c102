"""DuckDB reference queries for the corpus jobs, covering the output columns that do not depend on a model."""

_SPLIT_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Generates every pair of documents that share a shingle, so it is only suitable for small corpora.
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_SPLIT_WORDS_TEMPLATE.format(_LOWERCASE_TEXT_EXPR)} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)],
        lambda run: concat_ws(' ', run[1], run[2], run[3])
    ))) AS shingles
    FROM worded
),
holders AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, component_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, component_id FROM reached JOIN links USING (doc_id) WHERE component_id < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) > 0, min(doc_id) OVER (PARTITION BY shingles), doc_id) AS class_id
FROM sets JOIN (SELECT doc_id, min(component_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

TEXT_METRICS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, {_SPLIT_WORDS_TEMPLATE.format("whole")} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS start
    FROM (SELECT doc_id, list_zip(words, words[2:], words[3:], true) AS runs FROM texts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
