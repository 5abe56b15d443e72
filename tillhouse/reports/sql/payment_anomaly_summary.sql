SELECT anomaly_type, count(*) AS payment_count, sum(amount_paid) AS total_amount,
       count(*) / (SELECT count(*) FROM stg_payments) AS anomaly_rate
FROM anomalous_payments
GROUP BY anomaly_type
