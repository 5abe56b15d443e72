SELECT order_id,
       coalesce(ordered_at > paid_at, false) AS paid_early,
       coalesce(paid_at > shipped_at, false) AS shipped_early,
       coalesce(shipped_at > delivered_at, false) AS delivered_early
FROM stg_orders
WHERE paid_early OR shipped_early OR delivered_early
