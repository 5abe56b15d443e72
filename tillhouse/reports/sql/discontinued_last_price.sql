WITH last_active AS (
    SELECT product_id, valid_from AS active_from, selling_price AS last_active_price
    FROM snap_products
    WHERE NOT is_deleted
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY product_id)
), found AS (
    SELECT d.product_id,
           (SELECT min(v.valid_from) FROM snap_products v
            WHERE v.product_id = d.product_id
              AND (active_from IS NULL OR v.valid_from > active_from))
               AS discontinued_at,
           last_active_price,
           (SELECT arg_max(v.selling_price, v.valid_from) FROM snap_products v
            WHERE v.product_id = d.product_id AND NOT v.is_deleted AND v.valid_from < active_from
              AND v.selling_price <> last_active_price) AS previous_price
    FROM snap_products d LEFT JOIN last_active USING (product_id)
    WHERE d.valid_to IS NULL AND d.is_deleted
)
SELECT *, last_active_price - previous_price AS price_change FROM found
