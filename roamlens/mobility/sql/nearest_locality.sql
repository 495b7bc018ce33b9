WITH localities AS (
    SELECT * FROM (
        SELECT locality_id, try_cast(replace(l.lat, ',', '.') AS DOUBLE) AS lat,
            try_cast(replace(l.lng, ',', '.') AS DOUBLE) AS lon
        FROM geo_localities l
        WHERE regexp_full_match(l.lat, ' *[+-]?[0-9]+([.,][0-9]+)? *')
            AND regexp_full_match(l.lng, ' *[+-]?[0-9]+([.,][0-9]+)? *')
    ) WHERE abs(lat) <= 90 AND abs(lon) <= 180
), assigned AS (
    SELECT user_id, unnest(min({apart: km(e, l), locality_id: locality_id}))
    FROM placed e, localities l GROUP BY event_no, user_id
)
SELECT locality_id, count(apart) AS events, count(DISTINCT user_id) AS users,
    avg(apart) AS mean_km, max(apart) AS max_km
FROM localities LEFT JOIN assigned USING (locality_id) GROUP BY locality_id
