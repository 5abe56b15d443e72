-- The sales lines whose product had a version at order time.
SELECT s.*, scd_id AS product_sk, category,
       (revenue - quantity * cost_price::DECIMAL(24,2))::DECIMAL(24,2) AS profit
FROM sales_lines s
ASOF JOIN snap_products p ON p.product_id = s.product_id AND ordered_at >= valid_from
