SELECT *
FROM delivered_employees
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1
