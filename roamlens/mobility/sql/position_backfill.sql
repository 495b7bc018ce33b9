WITH filled AS (
    SELECT e.user_id, e.event_type, e.event_ts, s.lat, s.lon, s.event_ts AS source_ts
    FROM activity e LEFT JOIN tracks s ON s.user_id = e.user_id
        AND s.event_ts BETWEEN e.event_ts - INTERVAL 24 HOURS AND e.event_ts
    WHERE NOT e.has_position AND e.user_id IS NOT NULL AND e.event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.event_no ORDER BY s.event_ts DESC, s.lat, s.lon) = 1
)
SELECT filled.*, zone_id FROM filled LEFT JOIN nearest USING (lat, lon)
