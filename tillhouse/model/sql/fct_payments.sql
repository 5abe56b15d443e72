SELECT md5(payment_id) AS payment_sk, payment_method_sk, md5(store_id) AS store_sk,
       @date_key(paid_at) AS payment_date_key, payment_id, order_id, customer_id, amount_paid,
       currency, payment_status, payment_type, (amount_paid < 0) IS TRUE AS is_refund, paid_at
FROM valid_payments LEFT JOIN dim_payment_method USING (payment_method_id)
