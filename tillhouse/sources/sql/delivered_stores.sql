-- Every distinct delivery of stores, typed.
SELECT pk AS store_id,
       $name AS store_name,
       $city AS city,
       $state AS state,
       $address AS address,
       $phone AS phone,
       $managerName AS manager_name,
       @date($openedDate) AS opened_date,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_stores)
