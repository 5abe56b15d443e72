-- Every distinct delivery of payment methods, typed.
SELECT pk AS payment_method_id,
       $name AS method_name,
       $provider AS provider,
       coalesce(@bool($isDigital), false) AS is_digital,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_payment_methods)
