SELECT customer_id, order_id, store_id, status, discount_code, total_amount, ordered_at
FROM stg_orders
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY ordered_at DESC NULLS LAST, order_id DESC
) = 1
