WITH last_positions AS (
    SELECT event.user AS user_id, lat, lon FROM deliveries
    WHERE has_position AND event.user IS NOT NULL
    QUALIFY event.datetime = max(event.datetime) OVER (PARTITION BY event.user)
), followers AS (
    SELECT * FROM follows JOIN last_positions USING (user_id) JOIN nearest USING (lat, lon)
), pairs AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right,
        arg_min(a.zone_id, (a.distance_km, a.zone_id)) AS zone_id
    FROM followers a JOIN followers b USING (channel_id)
    WHERE a.user_id < b.user_id AND km(a, b) <= 1 GROUP BY ALL
)
SELECT user_left, user_right, last_day + 1 AS processed_dttm, zone_id,
    timezone(tz_name, timezone('UTC', processed_dttm::TIMESTAMP)) AS local_time
FROM pairs ANTI JOIN exchanges USING (user_left, user_right) JOIN own_clocks USING (zone_id), period
WHERE tz_name IS NOT NULL
