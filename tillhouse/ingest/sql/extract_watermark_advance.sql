WITH records AS (
    SELECT entity, run_date, @time($updatedAt) AS updated_at, true AS is_record
    FROM (SELECT entity, run_date, unnest(elements) AS doc FROM usable_pages)
    WHERE json_type(doc) = 'OBJECT'
), runs AS (
    SELECT entity, run_date,
           greatest(
               coalesce(@utc(last_updated), TIMESTAMP '1970-01-01'),
               (SELECT max(r.updated_at) FROM records r
                WHERE r.entity = p.entity AND r.run_date < p.run_date)
           ) AS watermark_before
    FROM (SELECT DISTINCT entity, run_date FROM api_pages) p
    LEFT JOIN extract_watermarks ON entity_name = entity
)
SELECT entity, run_date, watermark_before,
       count(*) FILTER (updated_at > watermark_before) AS new_records,
       count(*) FILTER (updated_at <= watermark_before) AS stale_records,
       count(*) FILTER (is_record AND updated_at IS NULL) AS undated_records,
       greatest(watermark_before, max(updated_at)) AS watermark_after
FROM runs LEFT JOIN records USING (entity, run_date)
GROUP BY entity, run_date, watermark_before
