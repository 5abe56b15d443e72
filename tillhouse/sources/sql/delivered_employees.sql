-- Every distinct delivery of employees, typed.
SELECT pk AS employee_id,
       $storeId AS store_id,
       $firstName AS first_name,
       $lastName AS last_name,
       $email AS email,
       $role AS role,
       @date($hiredDate) AS hired_date,
       coalesce(@bool($isDeleted), false) AS is_deleted,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_employees)
