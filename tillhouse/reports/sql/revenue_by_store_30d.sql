SELECT store_name, city, sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM sales_lines JOIN stg_stores USING (store_id)
WHERE ordered_at::DATE BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
GROUP BY ALL
