SELECT product_id, store_id, snapshot_date, end_of_day_stock,
       (bool_or(units_moved > 0) OVER (
           PARTITION BY product_id, store_id ORDER BY snapshot_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) IS TRUE AS after_first_receipt
FROM daily_stock
QUALIFY end_of_day_stock < 0
