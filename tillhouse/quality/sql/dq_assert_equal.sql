SELECT order_id, total_amount AS actual, sum(line_total) - coalesce(discount_amount, 0) AS expected
FROM stg_orders JOIN stg_order_items USING (order_id)
GROUP BY order_id, total_amount, discount_amount
HAVING actual <> expected
