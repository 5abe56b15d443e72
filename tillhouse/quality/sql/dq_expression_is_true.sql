SELECT order_item_id, line_total,
       round(quantity * unit_price::DECIMAL(24,2) * (1 - discount_pct * 0.01), 2) AS expected_total
FROM stg_order_items
WHERE line_total <> expected_total
