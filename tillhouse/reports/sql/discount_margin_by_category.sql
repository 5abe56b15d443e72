SELECT category, count(*) AS line_count, count(*) FILTER (discount_pct > 0) AS discounted_lines,
       avg(discount_pct) AS avg_discount_pct, sum(discount_pct - 20) > 0 AS heavy_discount,
       sum(revenue) AS revenue, sum(profit) AS gross_profit,
       sum(profit)::DOUBLE / nullif(sum(revenue) FILTER (profit IS NOT NULL), 0) AS margin_share
FROM product_sales
GROUP BY category
