"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
)"""

WORDS_WITHOUT_REPEATS = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
recurring AS (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS again FROM windows),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated
    FROM recurring
),
word_counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded JOIN word_counts USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""

LONGEST_URL_RULES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts
LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
