SELECT paid_date, count_a, count_b, abs(count_a - count_b) AS diff_count,
       CASE sign(count_a - count_b) WHEN 1 THEN diff_count WHEN 0 THEN 1 ELSE 0 END
         AS row_count_delta
FROM (SELECT paid_at::DATE AS paid_date, count(*) AS count_a FROM stg_orders GROUP BY 1)
FULL JOIN (SELECT paid_at::DATE AS paid_date, count(*) AS count_b FROM stg_payments GROUP BY 1)
     USING (paid_date)
WHERE paid_date IS NOT NULL
