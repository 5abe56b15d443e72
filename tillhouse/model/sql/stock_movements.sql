-- The movements of a known pair, with their effect on its stock.
SELECT product_id, store_id, moved_at,
       coalesce(CASE WHEN movement_type IN ('IN', 'ADJUSTMENT') THEN quantity::BIGINT
                     WHEN movement_type = 'OUT' THEN -quantity::BIGINT END, 0) AS effect
FROM stg_inventory_movements
WHERE product_id IS NOT NULL AND store_id IS NOT NULL
