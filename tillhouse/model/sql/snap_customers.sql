SELECT md5(customer_id || '-' || updated_at::VARCHAR || '+00') AS scd_id,
       * EXCLUDE (extracted_at),
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM delivered_customers this
WHERE updated_at IS NOT NULL
  AND NOT EXISTS (
      FROM delivered_customers earlier
      WHERE earlier.customer_id = this.customer_id
        AND earlier.extracted_at < this.extracted_at
        AND earlier.updated_at >= this.updated_at
  )
