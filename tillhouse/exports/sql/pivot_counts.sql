SELECT store_id,
       count(*) FILTER (status = 'pending') AS n_pending,
       count(*) FILTER (status = 'paid') AS n_paid,
       count(*) FILTER (status = 'shipped') AS n_shipped,
       count(*) FILTER (status = 'delivered') AS n_delivered,
       count(*) FILTER (status = 'cancelled') AS n_cancelled,
       coalesce(sum(total_amount) FILTER (status = 'pending'), 0) AS pending_amount,
       coalesce(sum(total_amount) FILTER (status = 'paid'), 0) AS paid_amount,
       coalesce(sum(total_amount) FILTER (status = 'shipped'), 0) AS shipped_amount,
       coalesce(sum(total_amount) FILTER (status = 'delivered'), 0) AS delivered_amount,
       coalesce(sum(total_amount) FILTER (status = 'cancelled'), 0) AS cancelled_amount
FROM stg_orders
GROUP BY store_id
