WITH timely AS (SELECT * FROM direct_messages WHERE is_timely AND has_position)
SELECT m.sender AS message_from, m.recipient AS message_to, m.event_ts AS sent_ts,
    r.event_ts AS reply_ts, km(m, r) AS distance_km
FROM timely m JOIN timely r ON r.sender = m.recipient AND r.recipient = m.sender
    AND r.event_ts > m.event_ts AND r.event_ts <= m.event_ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY m.event_no ORDER BY r.event_ts, r.lat, r.lon) = 1
