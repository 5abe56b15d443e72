WITH sold AS (
    SELECT product_id, store_id, sum(quantity) AS units
    FROM sales_lines
    WHERE ordered_at::DATE BETWEEN '2025-11-01' AND '2025-11-30'
    GROUP BY ALL
), held AS (
    SELECT product_id, store_id, arg_max(end_of_day_stock, snapshot_date) AS on_hand,
           count_if(end_of_day_stock > 0)::INT AS days_in_stock
    FROM daily_stock
    WHERE snapshot_date BETWEEN '2025-11-01' AND '2025-11-30'
    GROUP BY ALL
)
SELECT product_id, store_id, coalesce(units, 0)::BIGINT AS units_sold, on_hand, days_in_stock,
       CASE WHEN units > 0 THEN if(on_hand < 0, 0, on_hand) * 30 / units END AS days_of_cover
FROM sold FULL JOIN held USING (product_id, store_id)
WHERE product_id IN (SELECT product_id FROM pareto_products WHERE is_top_fifth)
  AND store_id IN (SELECT store_id FROM stg_stores)
