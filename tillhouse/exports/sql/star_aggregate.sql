SELECT store_id, product_id, movement_type, reference_type,
       count(*) AS movements, sum(quantity)::BIGINT AS total_quantity
FROM stg_inventory_movements
GROUP BY ALL
