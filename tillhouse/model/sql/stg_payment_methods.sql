SELECT *
FROM delivered_payment_methods
QUALIFY row_number() OVER (PARTITION BY payment_method_id ORDER BY extracted_at DESC) = 1
