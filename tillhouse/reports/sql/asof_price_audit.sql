SELECT order_item_id, s.product_id, valid_from AS version_from,
       coalesce(ordered_at < valid_from, false) AS before_first_version,
       selling_price AS list_price, unit_price - selling_price AS price_gap
FROM sales_lines s
LEFT JOIN snap_products p
     ON p.product_id = s.product_id AND ordered_at < coalesce(valid_to, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY valid_from) = 1
