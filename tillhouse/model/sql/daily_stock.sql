SELECT product_id, store_id, snapshot_date,
       sum(if(moved_at::DATE = snapshot_date, effect, 0))::BIGINT AS units_moved,
       sum(if(moved_at::DATE BETWEEN DATE '2023-01-01' AND snapshot_date, effect, 0))::BIGINT
           AS end_of_day_stock
FROM (SELECT *, DATE '2023-01-01' + unnest(range(1096))::INTEGER AS snapshot_date
      FROM stock_movements)
GROUP BY ALL
