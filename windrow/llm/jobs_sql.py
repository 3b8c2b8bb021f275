"""Brute-force DuckDB SQL reference implementations for some of the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower('text')}, '[^\x20\x09-\x0D]+')"

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
           {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule_host || rule_path) DESC) = 1
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower("text")} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), placed AS (
    SELECT doc, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc,
           concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc, doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc) GROUP BY ALL
), shared AS (
    SELECT a.doc, b.doc AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc <> b.doc GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc, other
    FROM shared JOIN sizes a ON a.doc = shared.doc JOIN sizes b ON b.doc = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached(doc, doc_id) AS (
    SELECT doc, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.doc = sizes.doc) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc = sizes.doc) AS n_links
FROM sizes
"""

WORD_FREQUENCY_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, held_out, list_append({_WORDS_SQL}, '') AS tokens
    FROM documents
), uses AS (
    SELECT doc, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM uses WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM uses LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, n
"""
