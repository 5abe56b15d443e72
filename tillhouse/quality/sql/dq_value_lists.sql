SELECT 'order_status' AS check_name, status AS bad_value, count(*) AS row_count
FROM stg_orders WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
GROUP BY status
UNION ALL
SELECT 'movement_type', movement_type, count(*)
FROM stg_inventory_movements WHERE movement_type NOT IN ('IN', 'OUT', 'ADJUSTMENT')
GROUP BY movement_type
UNION ALL
SELECT 'discount_code', discount_code, count(*)
FROM stg_orders WHERE discount_code IN ('TEST', 'STAFFONLY')
GROUP BY discount_code
