-- Each store's true delivery times, sorted.
SELECT store_id, list_sort(list((epoch_us(delivered_at) - epoch_us(ordered_at)) / 3.6e9)) AS hours
FROM stg_orders
WHERE cancelled_at IS NULL AND delivered_at >= ordered_at
GROUP BY store_id
