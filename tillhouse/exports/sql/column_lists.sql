WITH months AS (
    SELECT strftime(ordered_at, '%Y-%m') AS year_month, count(*)::VARCHAR AS order_count,
           max(discount_code) FILTER (cancelled_at IS NOT NULL) AS last_code
    FROM stg_orders
    WHERE ordered_at IS NOT NULL
    GROUP BY 1
), lists (column_name, found) AS (
    SELECT 'year_month', list(year_month ORDER BY year_month) FROM months
    UNION ALL SELECT 'order_count', list(order_count ORDER BY year_month) FROM months
    UNION ALL SELECT 'last_code', list(last_code ORDER BY year_month) FROM months
)
SELECT column_name, coalesce(found, []) AS value_list,
       if(found IS NULL, 'none', found[1]) AS single_value
FROM lists
