"""Reference implementations of corpus queries in DuckDB SQL, over views of the input tables.

These brute-force queries evaluate every window and every rule, so they are only suitable for
validating the Spark results on small tables.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from chalkline.llm.url_filter import BLOCKLIST_PATTERNS

REPEATED_PASSAGES = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS hex_bytes
    FROM documents
), bytes AS (
    SELECT row_no, doc_id, unnest(range(len(hex_bytes))) AS place, unnest(hex_bytes) AS hex_byte
    FROM texts
), windows AS (
    SELECT *, string_agg(hex_byte, '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS ahead
    FROM bytes
), first_uses AS (
    SELECT ahead, min(doc_id) AS first_id FROM windows WHERE len(ahead) = 2 * 50 GROUP BY ahead
), covered AS (
    SELECT row_no, place, hex_byte, bool_or(coalesce(first_id < doc_id, false)) OVER (
        PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING
    ) AS removed
    FROM windows LEFT JOIN first_uses USING (ahead)
), edges AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens
    FROM covered
), totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(hex_byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM edges GROUP BY row_no
)
SELECT doc_id, len(hex_bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""

URL_VERDICTS = rf"""
WITH addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address,
        translate(address, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
        regexp_extract(lowered, '^[^/?]*') AS host,
        regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path
    FROM pages
), policy(site, section, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns AS (
    SELECT unnest(listed) AS pattern, unnest(range(len(listed))) AS place
    FROM (SELECT {list(BLOCKLIST_PATTERNS)} AS listed)
), expressions AS (
    SELECT *, replace(replace(replace(regexp_escape(pattern),
        '\^', '([^a-z0-9]|$)'), '\*', '.*'), '\|\|', '^([^/?]*\.)?') AS expression
    FROM patterns
), judged AS (
    SELECT page_id, host, path, (
        SELECT max_by(site || section, len(site || section)) FROM policy
        WHERE ends_with('.' || host, '.' || site) AND starts_with(path, section)
    ) AS rule, (
        SELECT min_by(pattern, place) FROM expressions
        WHERE regexp_matches(lowered, expression, 's')
    ) AS fitting
    FROM addresses
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(fitting IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, fitting, NULL) AS pattern
FROM judged LEFT JOIN policy ON rule = site || section
"""
