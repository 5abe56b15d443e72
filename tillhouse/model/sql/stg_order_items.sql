SELECT *
FROM delivered_order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY extracted_at DESC) = 1
