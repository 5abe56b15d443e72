FROM (
    SELECT 'item_order' AS check_name, order_item_id AS child_id, order_id AS missing_id
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', order_item_id, product_id
    FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'order_customer', order_id, customer_id
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'payment_live_order', payment_id, order_id
    FROM stg_payments ANTI JOIN (FROM stg_orders WHERE cancelled_at IS NULL) USING (order_id)
    WHERE amount_paid > 0
)
WHERE missing_id IS NOT NULL
