SELECT a.user_id AS user_left, b.user_id AS user_right,
    count(DISTINCT least(a.day, b.day)) AS days,
    min(least(a.event_ts, b.event_ts)) AS first_ts, max(least(a.event_ts, b.event_ts)) AS last_ts,
    min(km(a, b)) AS min_km
FROM tracks a JOIN tracks b
    ON b.event_ts BETWEEN a.event_ts - INTERVAL 10 MINUTES AND a.event_ts + INTERVAL 10 MINUTES
WHERE CASE WHEN a.user_id < b.user_id THEN km(a, b) <= 0.1 END
GROUP BY ALL
