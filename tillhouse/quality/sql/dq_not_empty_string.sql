SELECT customer_id, field_name, length(value) = 0 AS empty_untrimmed
FROM (SELECT customer_id,
             unnest(['firstName', 'lastName', 'email', 'phone', 'address', 'city']) AS field_name,
             unnest([first_name, last_name, email, phone, address, city]) AS value
      FROM stg_customers)
WHERE replace(value, ' ', '') = ''
