-- Every distinct delivery of customers, typed.
SELECT pk AS customer_id,
       $firstName AS first_name,
       $lastName AS last_name,
       $email AS email,
       $phone AS phone,
       $segment AS segment,
       $tier AS tier,
       $address AS address,
       $city AS city,
       $state AS state,
       coalesce(@bool($isDeleted), false) AS is_deleted,
       @time($effectiveFrom) AS effective_from,
       @time($registeredAt) AS registered_at,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_customers)
