SELECT md5(order_item_id) AS sales_sk,
       (SELECT arg_max(scd_id, valid_from) FROM snap_customers c
        WHERE c.customer_id = s.customer_id AND valid_from <= s.ordered_at) AS customer_sk,
       product_sk,
       CASE WHEN store_id IN (SELECT store_id FROM stg_stores) THEN md5(store_id) END AS store_sk,
       CASE WHEN employee_id IN (SELECT employee_id FROM stg_employees)
            THEN md5(employee_id) END AS employee_sk,
       @date_key(ordered_at) AS order_date_key,
       order_id, order_item_id, quantity, unit_price, discount_pct,
       round(unit_price::DECIMAL(24,2) * discount_pct * 0.01, 2)::DECIMAL(18,2) AS discount_amount,
       revenue, profit AS gross_profit, status AS order_status
FROM sales_lines s
LEFT JOIN (SELECT order_item_id, product_sk, profit FROM product_sales) USING (order_item_id)
