-- The lines of orders that were not cancelled.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct,
       line_total AS revenue,
       customer_id, store_id, employee_id, status, ordered_at
FROM stg_order_items JOIN stg_orders USING (order_id)
WHERE cancelled_at IS NULL
