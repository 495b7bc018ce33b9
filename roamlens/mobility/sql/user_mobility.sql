WITH centres AS (
    SELECT user_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon,
        sqrt(x * x + y * y + z * z) >= 1e-9 AS is_defined
    FROM (
        SELECT user_id, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
            sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
        FROM tracks GROUP BY user_id
    )
), linked AS (
    SELECT *, lag({lat: lat, lon: lon}, 1, {lat: lat, lon: lon})
        OVER (PARTITION BY user_id ORDER BY event_ts, lat, lon) AS origin
    FROM tracks
)
SELECT user_id, count(*) AS events, count(DISTINCT day) AS active_days,
    sum(km(origin, e)) AS path_km, max(km(origin, e)) AS max_hop_km,
    round(sqrt(avg(km(e, c) ** 2) FILTER (is_defined)), 3) AS radius_km
FROM linked e JOIN centres c USING (user_id) GROUP BY user_id
