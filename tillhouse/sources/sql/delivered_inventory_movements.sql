-- Every distinct delivery of inventory movements, typed.
SELECT pk AS movement_id,
       $productId AS product_id,
       $storeId AS store_id,
       $movementType AS movement_type,
       @int($quantity) AS quantity,
       $referenceId AS reference_id,
       $referenceType AS reference_type,
       $notes AS notes,
       @time($movedAt) AS moved_at,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_inventory_movements)
