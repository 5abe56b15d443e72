WITH declared (table_name, column_name, checks, parent) AS (VALUES
    ('dim_date', 'date_key', ['not_null', 'unique'], NULL),
    ('dim_date', 'calendar_date', ['not_null', 'unique'], NULL),
    ('dim_customer', 'customer_sk', ['not_null', 'unique'], NULL),
    ('dim_product', 'product_sk', ['not_null', 'unique'], NULL),
    ('dim_store', 'store_sk', ['not_null', 'unique'], NULL),
    ('dim_store', 'store_id', ['not_null', 'unique'], NULL),
    ('dim_employee', 'employee_sk', ['not_null', 'unique'], NULL),
    ('dim_payment_method', 'payment_method_sk', ['not_null', 'unique'], NULL),
    ('fct_sales', 'sales_sk', ['not_null', 'unique'], NULL),
    ('fct_payments', 'payment_sk', ['not_null', 'unique'], NULL),
    ('flagged_payments', 'payment_id', ['not_null', 'unique'], NULL),
    ('fct_inventory_daily', 'inventory_daily_sk', ['not_null', 'unique'], NULL),
    ('fct_order_lifecycle', 'lifecycle_sk', ['not_null', 'unique'], NULL),
    ('fct_order_lifecycle', 'order_id', ['not_null', 'unique'], NULL),
    ('dim_customer', 'customer_id', ['not_null'], NULL),
    ('dim_product', 'product_id', ['not_null'], NULL),
    ('fct_sales', 'revenue', ['not_null'], NULL),
    ('fct_sales', 'customer_sk', ['not_null', 'relationships'], 'dim_customer.customer_sk'),
    ('fct_sales', 'product_sk', ['not_null', 'relationships'], 'dim_product.product_sk'),
    ('fct_sales', 'store_sk', ['not_null', 'relationships'], 'dim_store.store_sk'),
    ('fct_sales', 'order_date_key', ['not_null', 'relationships'], 'dim_date.date_key'),
    ('fct_payments', 'payment_method_sk', ['relationships'],
            'dim_payment_method.payment_method_sk'),
    ('fct_inventory_daily', 'product_sk', ['relationships'], 'dim_product.product_sk'),
    ('fct_inventory_daily', 'store_sk', ['relationships'], 'dim_store.store_sk'),
    ('fct_order_lifecycle', 'customer_sk', ['relationships'], 'dim_customer.customer_sk')
), cells (table_name, column_name, value) AS (
    SELECT 'dim_date', unnest(['date_key', 'calendar_date']),
           unnest([date_key::VARCHAR, calendar_date::VARCHAR])
    FROM dim_date
    UNION ALL
    SELECT 'dim_customer', unnest(['customer_sk', 'customer_id']),
           unnest([customer_sk, customer_id])
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', unnest(['product_sk', 'product_id']),
           unnest([product_sk, product_id])
    FROM dim_product
    UNION ALL
    SELECT 'dim_store', unnest(['store_sk', 'store_id']),
           unnest([store_sk, store_id])
    FROM dim_store
    UNION ALL
    SELECT 'dim_employee', unnest(['employee_sk']),
           unnest([employee_sk])
    FROM dim_employee
    UNION ALL
    SELECT 'dim_payment_method', unnest(['payment_method_sk']),
           unnest([payment_method_sk])
    FROM dim_payment_method
    UNION ALL
    SELECT 'fct_sales', unnest(['sales_sk', 'revenue', 'customer_sk', 'product_sk', 'store_sk',
           'order_date_key']),
           unnest([sales_sk, revenue::VARCHAR, customer_sk, product_sk, store_sk,
                   order_date_key::VARCHAR])
    FROM fct_sales
    UNION ALL
    SELECT 'fct_payments', unnest(['payment_sk', 'payment_method_sk']),
           unnest([payment_sk, payment_method_sk])
    FROM fct_payments
    UNION ALL
    SELECT 'flagged_payments', unnest(['payment_id']),
           unnest([payment_id])
    FROM anomalous_payments
    UNION ALL
    SELECT 'fct_inventory_daily', unnest(['inventory_daily_sk', 'product_sk', 'store_sk']),
           unnest([inventory_daily_sk, product_sk, store_sk])
    FROM fct_inventory_daily
    UNION ALL
    SELECT 'fct_order_lifecycle', unnest(['lifecycle_sk', 'order_id', 'customer_sk']),
           unnest([lifecycle_sk, order_id, customer_sk])
    FROM fct_order_lifecycle
), tallies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
), results AS (
    SELECT d.table_name, d.column_name, check_name,
           coalesce(CASE check_name
               WHEN 'not_null' THEN sum(t.n) FILTER (t.value IS NULL)
               WHEN 'unique' THEN count(t.value) FILTER (t.n > 1)
               ELSE sum(t.n) FILTER (t.value IS NOT NULL AND p.value IS NULL)
           END, 0)::BIGINT AS failures
    FROM (SELECT *, unnest(checks) AS check_name FROM declared) d
    LEFT JOIN tallies t ON t.table_name = d.table_name AND t.column_name = d.column_name
    LEFT JOIN tallies p ON p.table_name || '.' || p.column_name = parent AND p.value = t.value
    GROUP BY d.table_name, d.column_name, check_name
    UNION ALL
    SELECT 'fct_sales', 'revenue', 'business_rule', count(*) FROM dq_sales_revenue_positive
    UNION ALL
    SELECT 'fct_order_lifecycle', 'order_id', 'business_rule', count(*) FROM dq_lifecycle_sequential
    UNION ALL
    SELECT 'fct_inventory_daily', 'end_of_day_stock', 'business_rule', count(*)
    FROM dq_no_negative_stock
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM results
