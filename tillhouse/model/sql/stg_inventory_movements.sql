SELECT *
FROM delivered_inventory_movements
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY extracted_at DESC) = 1
