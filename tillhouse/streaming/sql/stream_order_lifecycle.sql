-- arg_max skips the rows in which its value is null.
WITH known AS (
    SELECT order_id, arg_max(COLUMNS('^status|^(ordered|paid|shipped|delivered|cancelled)_at'),
           extracted_at)
    FROM delivered_orders
    GROUP BY order_id
)
SELECT * EXCLUDE (elapsed), @rounded_hours(elapsed) AS total_hours
FROM (SELECT *, epoch_us(delivered_at) - epoch_us(ordered_at) AS elapsed FROM known)
