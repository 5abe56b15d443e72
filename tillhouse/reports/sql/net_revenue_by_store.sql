SELECT store_id,
       CASE WHEN year(paid_at) BETWEEN 2023 AND 2025 THEN strftime(paid_at, '%Y-%m') END
           AS year_month,
       coalesce(sum(amount_paid) FILTER (amount_paid > 0), 0) AS revenue,
       coalesce(-sum(amount_paid) FILTER (amount_paid < 0), 0) AS refunds,
       coalesce(sum(amount_paid), 0) AS net_amount
FROM valid_payments
GROUP BY ALL
