SELECT store_id, max(ordered_at) AS most_recent, TIMESTAMP '2025-11-24 06:00:00' AS threshold,
       most_recent::DATE < threshold::DATE AS fails_by_date
FROM stg_orders
GROUP BY store_id
HAVING most_recent < threshold
