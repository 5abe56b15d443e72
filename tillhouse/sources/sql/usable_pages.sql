SELECT * EXCLUDE (body), json_extract(doc, '$.data[*]') AS elements
FROM (SELECT *, @object(body) AS doc FROM api_pages)
WHERE json_type(doc, 'data') = 'ARRAY'
