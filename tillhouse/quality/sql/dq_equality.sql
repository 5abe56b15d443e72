WITH staged AS (
    SELECT product_id, category, round(cost_price, 1) AS cost_price,
           round(selling_price, 1) AS selling_price
    FROM stg_products
), open_versions AS (
    SELECT product_id, category, round(cost_price, 1), round(selling_price, 1)
    FROM snap_products
    WHERE valid_to IS NULL
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM staged EXCEPT FROM open_versions)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM open_versions EXCEPT FROM staged)
