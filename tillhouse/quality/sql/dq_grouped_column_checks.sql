WITH profile AS (
    SELECT store_id, count(*) AS row_count, count(DISTINCT employee_id) AS distinct_values,
           count(employee_id) AS filled
    FROM stg_orders
    GROUP BY store_id
)
SELECT store_id, check_name, row_count, distinct_values, filled / row_count AS not_null_proportion
FROM (SELECT *, unnest(['at_least_one', 'not_constant', 'not_null_proportion']) AS check_name,
             unnest([filled = 0, distinct_values = 1, 10 * filled < 9 * row_count]) AS failed
      FROM profile)
WHERE failed
