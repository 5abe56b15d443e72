-- The valid payments, each with its order's store if both exist.
SELECT p.*, store_id
FROM stg_payments p
LEFT JOIN (SELECT order_id, store_id FROM stg_orders JOIN stg_stores USING (store_id))
     USING (order_id)
WHERE payment_flag = 'valid'
