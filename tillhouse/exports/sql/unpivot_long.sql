SELECT pk AS product_id, $sku AS sku,
       unnest(['brand', 'category', 'selling_price', 'is_deleted']) AS field_name,
       unnest([$brand, $category, @money($sellingPrice)::VARCHAR, @bool($isDeleted)::VARCHAR])
           AS field_value
FROM latest_payloads
WHERE entity = 'products'
