SELECT order_id, paid_amount,
       coalesce(total_amount, 0) + coalesce(discount_amount, 0) AS gross_amount,
       coalesce(total_amount, 0) - coalesce(paid_amount, 0) AS balance,
       paid_amount::DOUBLE / nullif(total_amount, 0) AS paid_share
FROM stg_orders
LEFT JOIN (SELECT order_id, sum(amount_paid) AS paid_amount FROM stg_payments GROUP BY order_id)
     USING (order_id)
