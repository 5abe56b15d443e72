SELECT *
FROM delivered_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
