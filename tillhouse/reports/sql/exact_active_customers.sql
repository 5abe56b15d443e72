-- The true counts that the sketches estimate.
SELECT if(grouping(store_id) = 1, 'chain', 'store') AS scope, store_id,
       year(ordered_at) AS order_year,
       count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM stg_orders
WHERE cancelled_at IS NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY GROUPING SETS ((order_year, store_id), (order_year))
