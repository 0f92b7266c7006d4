"""DuckDB SQL for the expected results of `queries`, or for their deterministic parts."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWER_TEXT = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _repeat_coverage_ctes(ngram_size: int, partition_by: str) -> str:
    """Build CTEs that `split` texts into words and find the positions `covered` by repeated n-grams.

    An n-gram is repeated if its `partition_by` group has more than one row.
    """
    return f"""
split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - {ngram_size - 2})) AS start,
        unnest([array_to_string(words[i:i + {ngram_size - 1}], ' ')
                FOR i IN range(1, len(words) - {ngram_size - 2})]) AS content
    FROM split),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + {ngram_size})) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1))"""


TEXT_STATISTICS = f"""
WITH {_repeat_coverage_ctes(3, "doc_id, content")}
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '{_WORD_PATTERN}')] AS lines
    FROM split)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM covered GROUP BY ALL) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH {_repeat_coverage_ctes(35, "content")},
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_WORD_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first, NULL) AS refers_to
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first,
        payload_bytes >= 100 AND first < page_id AS is_revisit
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages))
"""

BASE_LICENSE_POSITIONS = f"""
WITH split AS (
    SELECT doc_id,
        regexp_extract_all({_LOWER_TEXT}, '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, start, label
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS start,
            unnest([array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(len(words))]) AS ahead
        FROM split)
    JOIN (VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
                 ('cc by nc ', 'cc-by-nc')) phrases(phrase, label)
    ON starts_with(ahead || ' ', phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{_UPPER}', '{_LOWER}')
            AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts
LEFT JOIN (VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
                  ('net', '/es/'), ('net', '/fr/')) rules(domain, prefix)
ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""
