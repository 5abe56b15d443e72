WITH RECURSIVE kept AS (
    SELECT page_id, pull_id, request_cursor, $next_cursor AS next_cursor,
           coalesce(@bool($has_more), false) AS has_more,
           len([e FOR e IN elements IF json_type(e) = 'OBJECT']) AS records
    FROM usable_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, request_cursor)
), visited AS (
    SELECT * FROM kept WHERE request_cursor IS NULL
    UNION
    SELECT k.*
    FROM visited v JOIN kept k ON k.pull_id = v.pull_id AND k.request_cursor = v.next_cursor
    WHERE v.has_more
)
SELECT p.pull_id,
       CASE WHEN count(v.page_id) = 0 THEN 'no_start'
            WHEN bool_and(v.has_more) THEN 'broken' ELSE 'complete' END AS outcome,
       count(v.page_id) AS pages_reached,
       coalesce(sum(v.records), 0)::BIGINT AS records_reached,
       count(k.page_id) - count(v.page_id) AS pages_unreached
FROM (SELECT DISTINCT pull_id FROM api_pages) p
LEFT JOIN kept k ON k.pull_id = p.pull_id
LEFT JOIN visited v ON v.page_id = k.page_id
GROUP BY p.pull_id
