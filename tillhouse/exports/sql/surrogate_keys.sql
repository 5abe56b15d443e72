SELECT order_id,
       md5(array_to_string([coalesce(p, '_surrogate_key_null_') FOR p IN parts], '-'))
           AS surrogate_key,
       md5(array_to_string([coalesce(p, '') FOR p IN parts], '-')) AS legacy_key
FROM (SELECT order_id, [customer_id, employee_id, discount_code, ordered_at::DATE::VARCHAR] AS parts
      FROM stg_orders)
