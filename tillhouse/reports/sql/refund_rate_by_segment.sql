SELECT segment, count(*) AS payment_count, count(*) FILTER (amount_paid < 0) AS refund_count,
       coalesce(-sum(amount_paid) FILTER (amount_paid < 0), 0) AS refunded_amount,
       refund_count / payment_count AS refund_rate
FROM valid_payments LEFT JOIN (FROM snap_customers WHERE valid_to IS NULL) USING (customer_id)
GROUP BY segment
