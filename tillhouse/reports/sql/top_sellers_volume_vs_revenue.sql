SELECT *, (rank() OVER (PARTITION BY category ORDER BY units DESC))::INTEGER AS units_rank,
       (rank() OVER (PARTITION BY category ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (SELECT category, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(revenue), 0) AS revenue
      FROM product_sales
      GROUP BY ALL)
QUALIFY units_rank <= 10 OR revenue_rank <= 10
