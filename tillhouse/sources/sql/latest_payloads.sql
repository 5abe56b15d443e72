SELECT *
FROM all_deliveries
QUALIFY row_number() OVER (PARTITION BY entity, pk ORDER BY extracted_at DESC) = 1
