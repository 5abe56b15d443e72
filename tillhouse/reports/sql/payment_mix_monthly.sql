SELECT *, payment_count / sum(payment_count) OVER same_month AS count_share,
       sum(payment_count * is_digital::INTEGER) OVER same_month / sum(payment_count) OVER same_month
           AS month_digital_share
FROM (
    SELECT strftime(paid_at, '%Y-%m') AS year_month, payment_method_id, is_digital,
           count(*) AS payment_count, coalesce(sum(amount_paid), 0) AS total_amount
    FROM valid_payments JOIN stg_payment_methods USING (payment_method_id)
    WHERE year(paid_at) BETWEEN 2023 AND 2025
    GROUP BY ALL
)
WINDOW same_month AS (PARTITION BY year_month)
