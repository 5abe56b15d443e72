SELECT method_name, count(*) AS payment_count, sum(amount_paid) AS total_amount,
       count(*) FILTER (amount_paid < 0) AS refund_count
FROM valid_payments JOIN stg_payment_methods USING (payment_method_id)
GROUP BY method_name
