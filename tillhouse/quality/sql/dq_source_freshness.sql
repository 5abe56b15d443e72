SELECT entity, max(updated_at) AS last_updated, max(extracted_at) AS last_extracted,
       (epoch_us(TIMESTAMP '2025-12-01 06:00:00') - epoch_us(last_updated)) / 3.6e9 AS age_hours,
       (age_hours > 24) IS TRUE AS is_stale
FROM entity_names LEFT JOIN all_deliveries USING (entity)
GROUP BY entity
