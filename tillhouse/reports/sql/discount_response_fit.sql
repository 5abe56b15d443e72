SELECT category, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount_pct) > 1
            THEN covar_pop(quantity, discount_pct) / var_pop(discount_pct) END AS units_slope,
       avg(quantity) - units_slope * avg(discount_pct) AS units_intercept,
       CASE WHEN count(DISTINCT discount_pct) > 1
            THEN covar_pop(profit, discount_pct) / var_pop(discount_pct) END AS profit_slope,
       avg(profit) - profit_slope * avg(discount_pct) AS profit_intercept
FROM product_sales
WHERE discount_pct BETWEEN 0 AND 100 AND profit IS NOT NULL
GROUP BY category
