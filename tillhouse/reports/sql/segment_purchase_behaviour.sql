SELECT segment, year_quarter, customers, order_count, total AS revenue,
       order_count / customers AS orders_per_customer,
       @mean_of_total(order_count) AS avg_order_value
FROM (
    SELECT latest.segment, format('Q{} {}', quarter(ordered_at), year(ordered_at)) AS year_quarter,
           count(DISTINCT s.customer_id) AS customers, count(DISTINCT order_id) AS order_count,
           coalesce(sum(revenue), 0) AS total
    FROM sales_lines s
    ASOF JOIN snap_customers c ON c.customer_id = s.customer_id AND ordered_at >= c.valid_from
    JOIN snap_customers latest ON latest.customer_id = s.customer_id AND latest.valid_to IS NULL
    WHERE year(ordered_at) BETWEEN 2023 AND 2025
    GROUP BY ALL
)
