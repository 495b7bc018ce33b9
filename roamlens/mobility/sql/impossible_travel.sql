WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, lat, lon) AS step
    FROM tracks
)
SELECT a.user_id, row_number() OVER (PARTITION BY a.user_id ORDER BY a.step) AS jump_no,
    a.event_ts AS from_ts, b.event_ts AS to_ts, km(a, b) AS distance_km,
    distance_km / nullif((epoch_us(to_ts) - epoch_us(from_ts)) / 3.6e9, 0) AS speed_kmh
FROM numbered a JOIN numbered b ON b.user_id = a.user_id AND b.step = a.step + 1
WHERE distance_km > 100 AND (from_ts = to_ts OR speed_kmh > 1000)
