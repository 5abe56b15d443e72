WITH stripped AS (
    SELECT page_id, url, url.replace('http://', '').replace('https://', '') AS rest,
           url.replace('android-app://', '').replace('http://', '').replace('https://', '')
               .regexp_split_to_array('[/?]')[1] AS host
    FROM pages
)
SELECT page_id, host,
       CASE WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
            WHEN contains(rest, '?') THEN '' ELSE rest END AS path,
       nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source,
       nullif(string_split(string_split(url, 'ref=')[2], '&')[1], '') AS ref,
       count(*) OVER (PARTITION BY host) AS host_pages
FROM stripped
