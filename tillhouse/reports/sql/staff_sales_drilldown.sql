WITH lines AS (
    SELECT if(year(ordered_at) BETWEEN 2023 AND 2025,
              'Q' || quarter(ordered_at) || ' ' || year(ordered_at), NULL) AS year_quarter,
           known.store_id, role, staff.employee_id, order_id, revenue
    FROM sales_lines s
    LEFT JOIN stg_stores known ON known.store_id = s.store_id
    LEFT JOIN stg_employees staff ON staff.employee_id = s.employee_id
)
SELECT depth::INT AS depth, year_quarter, if(depth > 1, store_id, NULL) AS store_id,
       if(depth > 2, role, NULL) AS role, if(depth > 3, employee_id, NULL) AS employee_id,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(revenue), 0) AS revenue
FROM (SELECT *, unnest(range(1, 5)) AS depth FROM lines)
GROUP BY ALL
