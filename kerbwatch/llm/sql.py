"""Reference DuckDB SQL that defines the exact results of the text queries. Not meant to scale."""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS gram
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = sizes.doc_id) AS n_links
FROM sizes
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS width, words
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), wanted AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM items
), windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM windows JOIN wanted USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS met,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(met, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
