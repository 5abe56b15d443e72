SELECT product_id, store_id, sum(effect)::BIGINT AS on_hand, count(*) AS movements,
       max(moved_at) AS last_moved_at
FROM stock_movements
GROUP BY ALL
