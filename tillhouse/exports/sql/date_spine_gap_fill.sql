WITH periods AS (
    SELECT grain,
           unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', ('1 ' || grain)::INTERVAL))
               AS period_start
    FROM (SELECT unnest(['hour', 'day', 'month']) AS grain)
), placed AS (
    SELECT order_id, grain, date_trunc(grain, ordered_at) AS period_start
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM stg_orders)
)
SELECT grain, (row_number() OVER (PARTITION BY grain ORDER BY period_start))::INTEGER AS period_no,
       period_start, count(order_id) AS order_count
FROM periods LEFT JOIN placed USING (grain, period_start)
GROUP BY grain, period_start
