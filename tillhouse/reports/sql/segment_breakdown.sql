SELECT segment, customers, total AS total_revenue, @mean_of_total(priced) AS avg_order_value
FROM (
    SELECT segment, count(DISTINCT customer_id) AS customers, sum(revenue) AS total,
           count(revenue) AS priced
    FROM sales_lines JOIN snap_customers USING (customer_id)
    WHERE valid_to IS NULL AND ordered_at >= valid_from
    GROUP BY segment
)
