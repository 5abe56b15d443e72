"""DuckDB SQL reference implementations of selected corpus queries, used to verify them in tests."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
              AND doc_id < max(doc_id) OVER same_key AS dropped
    FROM keyed
    WINDOW same_key AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
