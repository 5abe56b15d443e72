WITH changes AS (
    SELECT product_id, category, cost_price, selling_price, updated_at AS valid_from
    FROM delivered_products
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY extracted_at DESC) = 1
), starts AS (
    FROM changes
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR category IS DISTINCT FROM lag(category) OVER w
         OR cost_price IS DISTINCT FROM lag(cost_price) OVER w
         OR selling_price IS DISTINCT FROM lag(selling_price) OVER w
)
SELECT product_id, (row_number() OVER w)::INTEGER AS period_no, category, cost_price, selling_price,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
