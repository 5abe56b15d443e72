WITH sent AS (
    SELECT entity, pk, @object(raw_data) AS doc,
           row_number() OVER (
               PARTITION BY entity, pk ORDER BY _extracted_at DESC, delivery_id DESC
           ) = 1 AS is_current
    FROM franchise_feed
), placed AS (
    SELECT pk AS order_id, $customer_id AS customer_id, $store_id AS store_id,
           @time($pending_at) AS pending_at, @bool($is_deleted) AS is_cancelled,
           epoch_us(@time($delivered_at)) - epoch_us(@time($order_date)) AS micros
    FROM sent WHERE entity = 'orders' AND is_current
), customers AS (
    SELECT pk AS customer_id,
           md5(pk || '-' || max(@time($updated_at))::VARCHAR || '+00') AS customer_sk
    FROM sent WHERE entity = 'customers' GROUP BY pk
), stores AS (
    SELECT pk AS store_id, $region AS region, $manager_id AS manager_id
    FROM sent WHERE entity = 'stores' AND is_current
), costs AS (
    SELECT product_id, valid_from, cost_price
    FROM (SELECT pk AS product_id, @time($updated_at) AS valid_from,
                 @money($cost_price) AS cost_price, _extracted_at, delivery_id
          FROM (SELECT *, @object(raw_data) AS doc FROM franchise_feed WHERE entity = 'products'))
    QUALIFY valid_from > coalesce(max(valid_from) OVER (
        PARTITION BY product_id ORDER BY _extracted_at, delivery_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
), lines AS (
    SELECT *
    FROM (SELECT $order_id AS order_id, $product_id AS product_id, @int($quantity) AS quantity,
                 @money($unit_price) AS unit_price, @fraction($discount_pct) AS fraction,
                 @money($line_total) AS line_total
          FROM sent WHERE entity = 'order_items' AND is_current)
    JOIN (SELECT pk AS order_id, @time($order_date) AS ordered_at
          FROM sent WHERE entity = 'orders' AND is_current AND NOT @bool($is_deleted))
    USING (order_id)
), sales AS (
    SELECT order_id, count(*) AS line_count, sum(line_total) AS revenue,
           sum(round(unit_price::DECIMAL(24,2) * fraction, 2)) AS discount_amount,
           sum(line_total - quantity * cost_price::DECIMAL(24,2)) AS gross_profit
    FROM lines ASOF LEFT JOIN costs
      ON costs.product_id = lines.product_id AND ordered_at >= valid_from
    GROUP BY ALL
), payments AS (
    SELECT order_id, sum(amount) FILTER (flagged IS NOT TRUE) AS amount_paid,
           count(*) FILTER (flagged) AS flagged_count,
           list(DISTINCT note ORDER BY note) FILTER (note IS NOT NULL) AS notes
    FROM (SELECT $order_id AS order_id, @money($amount_paid) AS amount, $notes AS note,
                 amount = 0 OR amount < 0 AND $status <> 'refund' AS flagged
          FROM sent WHERE entity = 'payments' AND is_current)
    GROUP BY ALL
)
SELECT order_id, customer_sk, region, manager_id, pending_at, is_cancelled,
       @rounded_hours(micros) AS total_hours, coalesce(line_count, 0) AS sales_lines,
       revenue, discount_amount, gross_profit, amount_paid,
       coalesce(flagged_count, 0) AS flagged_count, coalesce(notes, []) AS notes
FROM placed
LEFT JOIN customers USING (customer_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN sales USING (order_id)
LEFT JOIN payments USING (order_id)
