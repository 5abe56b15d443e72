WITH id_counts AS (
    SELECT entity, $id AS id, count(*) AS n FROM latest_payloads GROUP BY ALL
), results (entity, field_name, check_name, failures) AS (
    SELECT entity, 'id', 'not_null', coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT
    FROM entity_names LEFT JOIN id_counts USING (entity) GROUP BY entity
    UNION ALL
    SELECT entity, 'id', 'unique', count(id) FILTER (n > 1)
    FROM entity_names LEFT JOIN id_counts USING (entity) GROUP BY entity
    UNION ALL
    SELECT 'customers', 'email', 'not_null', count(*) - count(email) FROM stg_customers
    UNION ALL
    SELECT 'customers', 'segment', 'not_null', count(*) - count(segment) FROM stg_customers
    UNION ALL
    SELECT 'customers', 'segment', 'accepted_values', count(DISTINCT segment) FROM stg_customers
    WHERE segment NOT IN ('retail', 'wholesale', 'vip', 'online', 'corporate')
    UNION ALL
    SELECT 'products', 'sellingPrice', 'not_null', count(*) - count(selling_price) FROM stg_products
    UNION ALL
    SELECT 'orders', 'status', 'accepted_values', count(DISTINCT status) FROM stg_orders
    WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    UNION ALL
    SELECT 'payments', 'payment_flag', 'not_null', count(*) - count(payment_flag) FROM stg_payments
    UNION ALL
    SELECT 'payments', 'payment_flag', 'accepted_values', count(DISTINCT payment_flag)
    FROM stg_payments WHERE payment_flag NOT IN ('valid', 'zero_amount', 'unexplained_negative')
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM results
