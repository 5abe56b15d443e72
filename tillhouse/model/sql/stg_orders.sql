SELECT *
FROM delivered_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
