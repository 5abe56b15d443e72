WITH first_load AS (
    SELECT *, 1 AS load_no
    FROM all_deliveries
    WHERE extracted_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY entity, pk ORDER BY extracted_at DESC) = 1
), second_load AS (
    SELECT l.*, 2 AS load_no
    FROM latest_payloads l
    WHERE (updated_at <= (SELECT max(updated_at) FROM first_load f WHERE f.entity = l.entity))
          IS NOT TRUE
)
SELECT * EXCLUDE (doc)
FROM (FROM first_load UNION ALL FROM second_load)
QUALIFY load_no = max(load_no) OVER (PARTITION BY entity, pk)
