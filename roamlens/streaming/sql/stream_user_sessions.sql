WITH gaps AS (
    SELECT user_id, event_ts, zone_id,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTES
            AS opens
    FROM activity LEFT JOIN nearest USING (lat, lon) WHERE is_timely AND user_id IS NOT NULL
)
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
    first(zone_id ORDER BY zone_id IS NULL, event_ts, zone_id) AS zone_id
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM gaps
) GROUP BY user_id, session_no
