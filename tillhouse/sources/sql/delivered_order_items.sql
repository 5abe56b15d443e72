-- Every distinct delivery of order items, typed.
SELECT pk AS order_item_id,
       $orderId AS order_id,
       $productId AS product_id,
       @int($quantity) AS quantity,
       @money($unitPrice) AS unit_price,
       coalesce(@pct($discountPct), 0)::DECIMAL(10,4) AS discount_pct,
       @money($lineTotal) AS line_total,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_order_items)
