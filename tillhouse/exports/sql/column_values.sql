SELECT (row_number() OVER (ORDER BY count(*) DESC, product_id NULLS LAST))::INTEGER AS value_rank,
       product_id, count(*) AS row_count
FROM stg_order_items
WHERE discount_pct > 0
GROUP BY product_id
QUALIFY value_rank <= 50
