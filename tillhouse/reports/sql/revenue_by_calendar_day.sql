SELECT d.*, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT order_id) AS order_count
FROM dim_date d LEFT JOIN sales_lines ON ordered_at::DATE = calendar_date
GROUP BY ALL
