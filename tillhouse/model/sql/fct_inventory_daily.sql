SELECT md5(concat_ws('-', product_id, store_id, snapshot_date)) AS inventory_daily_sk,
       product_sk, store_sk, @date_key(snapshot_date) AS snapshot_date_key, d.*
FROM daily_stock d
LEFT JOIN (FROM dim_product WHERE is_current) USING (product_id)
LEFT JOIN dim_store USING (store_id)
