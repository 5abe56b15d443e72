-- Every distinct delivery of products, typed.
SELECT pk AS product_id,
       $sku AS sku,
       $name AS product_name,
       $category AS category,
       $subCategory AS sub_category,
       $brand AS brand,
       $supplier AS supplier,
       @money($costPrice) AS cost_price,
       @money($sellingPrice) AS selling_price,
       coalesce(@bool($isDeleted), false) AS is_deleted,
       @time($effectiveFrom) AS effective_from,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_products)
