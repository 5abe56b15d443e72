WITH cleaned AS (
    SELECT brand, quantity,
           lower(category).regexp_replace('[ -]+', '_', 'g').regexp_replace('[^a-z0-9_]', '', 'g')
               AS slug
    FROM stg_order_items JOIN stg_products USING (product_id)
), items AS (
    SELECT brand, quantity,
           if(regexp_matches(slug, '^[0-9]'), '_', '') || slug || '_units' AS column_name
    FROM cleaned
    WHERE slug <> ''
), cells AS (
    SELECT brand, unnest((SELECT list(DISTINCT column_name) FROM items)) AS column_name
    FROM (SELECT DISTINCT brand FROM items)
)
SELECT brand, column_name, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (FROM items UNION ALL BY NAME FROM cells)
GROUP BY ALL
