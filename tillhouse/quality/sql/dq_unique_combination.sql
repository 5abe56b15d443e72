SELECT order_id, product_id, count(*) AS row_count
FROM stg_order_items
GROUP BY ALL
HAVING row_count > 1
