SELECT order_id, store_id, ordered_at, total_amount
FROM stg_orders
WHERE status = 'paid' AND paid_at IS NULL
