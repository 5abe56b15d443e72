SELECT *
FROM delivered_stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY extracted_at DESC) = 1
