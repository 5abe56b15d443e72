-- The raw logs of all nine entities.
SELECT entity, pk, raw_data, @object(raw_data) AS doc,
       @utc(updated_at) AS updated_at, @utc(_extracted_at) AS extracted_at
FROM (
    SELECT 'customers' AS entity, * FROM raw_customers
    UNION ALL SELECT 'products', * FROM raw_products
    UNION ALL SELECT 'stores', * FROM raw_stores
    UNION ALL SELECT 'employees', * FROM raw_employees
    UNION ALL SELECT 'payment_methods', * FROM raw_payment_methods
    UNION ALL SELECT 'orders', * FROM raw_orders
    UNION ALL SELECT 'order_items', * FROM raw_order_items
    UNION ALL SELECT 'payments', * FROM raw_payments
    UNION ALL SELECT 'inventory_movements', * FROM raw_inventory_movements
)
