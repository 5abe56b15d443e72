WITH ranges AS (
    SELECT product_id, valid_from AS version_from, effective_from AS lower_bound,
           coalesce(valid_to, TIMESTAMP '2099-01-01') AS upper_bound,
           row_number() OVER (PARTITION BY product_id ORDER BY lower_bound NULLS LAST, upper_bound)
               AS place
    FROM snap_products
)
SELECT this.* EXCLUDE (place), after.lower_bound AS next_lower_bound,
       (this.lower_bound < this.upper_bound) IS TRUE AS bounds_ok,
       after.place IS NULL OR (this.upper_bound = after.lower_bound) IS TRUE AS next_ok
FROM ranges this
LEFT JOIN ranges after ON after.product_id = this.product_id AND after.place = this.place + 1
WHERE NOT bounds_ok OR NOT next_ok
