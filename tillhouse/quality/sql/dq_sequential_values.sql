SELECT 'file_lines' AS check_name, file_name AS group_key,
       (lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no))::BIGINT AS previous_value,
       line_no::BIGINT AS this_value
FROM payment_csv_lines
QUALIFY this_value - previous_value <> 1
UNION ALL
SELECT 'trading_days', store_id, strftime(before, '%Y%m%d')::BIGINT, strftime(d, '%Y%m%d')::BIGINT
FROM (SELECT *, lag(d) OVER (PARTITION BY store_id ORDER BY d) AS before
      FROM (SELECT DISTINCT store_id, ordered_at::DATE AS d FROM stg_orders))
WHERE d - before <> 1
