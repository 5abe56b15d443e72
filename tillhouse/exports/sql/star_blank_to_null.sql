SELECT nullif(customer_id, '') AS c_customer_id_v1, nullif(segment, '') AS c_segment_v1,
       nullif(tier, '') AS c_tier_v1, nullif(city, '') AS c_city_v1, nullif(state,
       '') AS c_state_v1,
       registered_at AS c_registered_at_v1
FROM stg_customers
