-- The customers who get a score, and what became of them.
SELECT customer_id,
       (SELECT count(*) FROM stg_orders o
        WHERE o.customer_id = c.customer_id AND cancelled_at IS NULL
          AND ordered_at >= cutoff - INTERVAL 365 DAY AND ordered_at < cutoff) AS recent_orders,
       EXISTS (FROM snap_customers v
               WHERE v.customer_id = c.customer_id AND v.segment = 'vip'
                 AND v.valid_from >= cutoff AND v.valid_from < cutoff + INTERVAL 180 DAY)
                   AS upgraded
FROM (SELECT *, TIMESTAMP '2025-06-01' AS cutoff FROM snap_customers) c
WHERE segment = 'retail' AND NOT is_deleted
  AND valid_from < cutoff AND (valid_to IS NULL OR valid_to >= cutoff)
