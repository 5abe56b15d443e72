FROM (
    SELECT 'orders' AS source_relation, order_id AS record_id, customer_id, store_id, status,
           total_amount AS amount, paid_at::DATE AS paid_at
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'payments' AS source_relation, payment_id AS record_id, order_id, customer_id,
           payment_status AS status, amount_paid AS amount, paid_at::DATE AS paid_at
    FROM stg_payments
    UNION ALL BY NAME
    SELECT 'inventory_movements' AS source_relation, movement_id AS record_id, store_id, product_id,
           quantity::DECIMAL(12,2) AS amount
    FROM stg_inventory_movements
)
WHERE amount <> 0
