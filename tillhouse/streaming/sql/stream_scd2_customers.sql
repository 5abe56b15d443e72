SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current, segment, tier, address, city, is_deleted
FROM (
    FROM delivered_customers
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY extracted_at DESC) = 1
)
