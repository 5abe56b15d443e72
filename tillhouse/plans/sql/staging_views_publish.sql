WITH shown AS (
    SELECT entity, load_no, pk, @time($updatedAt) AS changed_at, extracted_at
    FROM (SELECT *, unnest([1, 2]) AS load_no FROM all_deliveries)
    WHERE load_no = 2 OR extracted_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY load_no, entity, pk ORDER BY extracted_at DESC) = 1
)
SELECT 'stg_' || entity AS view_name, load_no, count(pk) AS row_count,
       count(pk) - count(changed_at) AS undated_rows,
       max(changed_at) AS last_updated, max(extracted_at) AS last_extracted
FROM (SELECT entity, unnest([1, 2]) AS load_no FROM entity_names)
LEFT JOIN shown USING (entity, load_no)
GROUP BY ALL
