WITH changes AS (
    SELECT customer_id, valid_from AS changed_at,
           lag(segment) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_segment,
           segment AS to_segment
    FROM snap_customers
    QUALIFY from_segment <> to_segment
)
SELECT changes.*,
       coalesce(sum(revenue) FILTER (
           ordered_at >= changed_at - INTERVAL 90 DAY AND ordered_at < changed_at), 0)
           AS revenue_before,
       coalesce(sum(revenue) FILTER (
           ordered_at >= changed_at AND ordered_at < changed_at + INTERVAL 90 DAY), 0)
           AS revenue_after,
       revenue_after - revenue_before AS uplift
FROM changes LEFT JOIN sales_lines USING (customer_id)
GROUP BY customer_id, changed_at, from_segment, to_segment
