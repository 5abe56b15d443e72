SELECT store_id, count(*) AS order_count, sum(attempts)::BIGINT AS zero_payments,
       coalesce(sum(total_amount), 0) AS recoverable_amount
FROM stg_orders
JOIN (SELECT order_id, count(*) AS attempts FROM stg_payments WHERE amount_paid = 0 GROUP BY ALL)
     USING (order_id)
ANTI JOIN (SELECT order_id FROM stg_payments WHERE amount_paid > 0) USING (order_id)
WHERE cancelled_at IS NULL
GROUP BY store_id
