SELECT pattern, slot, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT ordered_at::DATE) AS trading_days,
       coalesce(sum(revenue), 0)::DOUBLE / trading_days AS revenue_per_day
FROM (SELECT *, unnest(['day_of_week', 'day_of_month']) AS pattern,
             unnest([dayofweek(ordered_at), day(ordered_at)])::INTEGER AS slot
      FROM sales_lines)
WHERE year(ordered_at) BETWEEN 2023 AND 2025
GROUP BY pattern, slot
