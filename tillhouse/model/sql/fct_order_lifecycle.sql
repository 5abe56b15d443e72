WITH timed AS (
    SELECT *, epoch_us(ordered_at) AS ordered, epoch_us(paid_at) AS paid,
           epoch_us(shipped_at) AS shipped, epoch_us(delivered_at) AS delivered
    FROM stg_orders
)
SELECT md5(order_id) AS lifecycle_sk, customer_sk, store_sk,
       @date_key(ordered_at) AS order_date_key, @date_key(paid_at) AS paid_date_key,
       @date_key(shipped_at) AS shipped_date_key, @date_key(delivered_at) AS delivered_date_key,
       order_id, ordered_at, paid_at, shipped_at, delivered_at, cancelled_at, status,
       cancelled_at IS NOT NULL AS is_cancelled,
       @rounded_hours(paid - ordered) AS hours_to_payment,
       @rounded_hours(shipped - paid) AS hours_to_shipment,
       @rounded_hours(delivered - shipped) AS hours_to_delivery,
       @rounded_hours(delivered - ordered) AS total_hours,
       total_amount, discount_amount
FROM timed
LEFT JOIN (FROM dim_customer WHERE is_current) USING (customer_id)
LEFT JOIN dim_store USING (store_id)
