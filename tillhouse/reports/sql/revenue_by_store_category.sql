WITH categories AS (
    SELECT store_id, category, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_id) AS order_count
    FROM product_sales JOIN stg_stores USING (store_id)
    GROUP BY ALL
), stores AS (
    SELECT store_id, sum(revenue) AS store_revenue,
           (rank() OVER (ORDER BY sum(revenue) DESC))::INTEGER AS store_rank
    FROM categories
    GROUP BY store_id
)
SELECT categories.*,
       (rank() OVER (PARTITION BY store_id ORDER BY revenue DESC))::INTEGER AS category_rank,
       store_revenue, store_rank
FROM categories JOIN stores USING (store_id)
