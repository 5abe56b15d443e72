FROM (
    SELECT 'orders' AS side, customer_id, count(*) AS num_rows
    FROM stg_orders WHERE paid_at IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'payments', customer_id, count(*)
    FROM stg_payments WHERE amount_paid > 0 GROUP BY customer_id
)
QUALIFY count(*) OVER (PARTITION BY customer_id, num_rows) = 1
