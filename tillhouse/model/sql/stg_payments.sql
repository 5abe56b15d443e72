SELECT *
FROM delivered_payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY extracted_at DESC) = 1
