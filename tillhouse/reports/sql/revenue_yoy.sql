WITH months AS (
    SELECT city, date_trunc('month', ordered_at) AS start, coalesce(sum(revenue), 0) AS revenue
    FROM sales_lines JOIN stg_stores USING (store_id)
    WHERE year(ordered_at) BETWEEN 2023 AND 2025
    GROUP BY ALL
)
SELECT this.city, strftime(this.start, '%Y-%m') AS year_month, this.revenue,
       earlier.revenue AS prior_year_revenue,
       (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS growth
FROM months this
LEFT JOIN months earlier
     ON earlier.city IS NOT DISTINCT FROM this.city AND earlier.start = this.start - INTERVAL 1 YEAR
