WITH buckets AS (
    SELECT n::INTEGER AS bucket_no,
           if(n = 0, NULL, 10 + 50 * (n - 1))::DECIMAL(12,2) AS lower_edge,
           if(n = 21, NULL, 10 + 50 * n)::DECIMAL(12,2) AS upper_edge
    FROM range(22) t (n)
)
SELECT buckets.*, count(line_total) AS line_count, coalesce(sum(line_total), 0) AS total_value
FROM buckets
LEFT JOIN stg_order_items
     ON (lower_edge IS NULL OR line_total >= lower_edge)
    AND (upper_edge IS NULL OR line_total < upper_edge)
GROUP BY ALL
