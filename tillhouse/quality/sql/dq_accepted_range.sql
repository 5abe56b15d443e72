SELECT order_item_id, 'discount_pct' AS rule_name, discount_pct::DECIMAL(16,4) AS checked_value
FROM stg_order_items WHERE discount_pct NOT BETWEEN 0 AND 100
UNION ALL
SELECT order_item_id, 'quantity', quantity
FROM stg_order_items WHERE quantity NOT BETWEEN 1 AND 999
UNION ALL
SELECT order_item_id, 'line_total', line_total
FROM stg_order_items WHERE line_total < 0 OR line_total > quantity * unit_price::DECIMAL(24,2)
