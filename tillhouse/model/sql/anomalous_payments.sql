-- The flagged payments, less the time of the run.
SELECT * EXCLUDE (created_at, extracted_at) RENAME (payment_flag AS anomaly_type)
FROM stg_payments
WHERE payment_flag IN ('zero_amount', 'unexplained_negative')
