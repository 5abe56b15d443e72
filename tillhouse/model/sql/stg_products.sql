SELECT *
FROM delivered_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
