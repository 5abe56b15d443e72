WITH located AS (
    SELECT entity, pk, radians(lat) AS north, radians(lon) AS east
    FROM (SELECT entity, pk, @degrees($lat) AS lat, @degrees($lon) AS lon FROM latest_payloads)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT c.pk AS customer_id, s.pk AS store_id,
       7922 * asin(sqrt(least(1,
           sin((s.north - c.north) / 2) ** 2
           + cos(c.north) * cos(s.north) * sin((s.east - c.east) / 2) ** 2))) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM located c JOIN located s ON c.entity = 'customers' AND s.entity = 'stores'
QUALIFY row_number() OVER (PARTITION BY c.pk ORDER BY distance_mi, s.pk) = 1
