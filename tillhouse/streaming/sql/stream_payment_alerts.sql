SELECT paid_at::DATE AS paid_date, count(*) AS payment_count,
       count(*) FILTER (payment_flag <> 'valid') AS flagged_count,
       flagged_count >= 2 AND 20 * flagged_count > payment_count AS alert
FROM stg_payments
WHERE paid_at IS NOT NULL
GROUP BY paid_date
