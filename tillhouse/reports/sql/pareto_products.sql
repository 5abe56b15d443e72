SELECT product_id, revenue, row_number() OVER best_first AS revenue_rank,
       (sum(revenue) OVER best_first)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
       5 * revenue_rank <= count(*) OVER () AS is_top_fifth
FROM (SELECT product_id, coalesce(sum(revenue),
        0) AS revenue FROM product_sales GROUP BY product_id)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
