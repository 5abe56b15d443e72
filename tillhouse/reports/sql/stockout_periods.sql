WITH marked AS (
    SELECT *, max(snapshot_date) FILTER (end_of_day_stock > 0)
                  OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date) AS last_in_stock
    FROM daily_stock
)
SELECT product_id, store_id, last_in_stock + 1 AS first_day, max(snapshot_date) AS last_day,
       count(*)::INTEGER AS days, max(snapshot_date) < DATE '2025-12-31' AS restocked
FROM marked
WHERE snapshot_date > last_in_stock
GROUP BY product_id, store_id, last_in_stock
