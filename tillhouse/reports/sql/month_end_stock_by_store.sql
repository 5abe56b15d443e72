SELECT store_id, strftime(snapshot_date, '%Y-%m') AS year_month,
       arg_max(units, snapshot_date) AS closing_units, avg(units) AS avg_daily_units,
       arg_max(in_stock, snapshot_date) AS products_in_stock
FROM (SELECT store_id, snapshot_date, sum(end_of_day_stock)::BIGINT AS units,
             count(*) FILTER (end_of_day_stock > 0) AS in_stock
      FROM daily_stock
      GROUP BY ALL)
GROUP BY ALL
