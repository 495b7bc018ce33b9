SELECT m.zone_id, count(DISTINCT m.event.message_id) AS messages, count(*) AS reactions,
    avg((r.zone_id = m.zone_id)::INT) AS local_share, avg(km(m, r)) AS mean_km
FROM (
    FROM located WHERE event_type = 'message'
    QUALIFY row_number() OVER (
        PARTITION BY event.message_id ORDER BY event_ts NULLS LAST, lat, lon) = 1
) m
JOIN located r ON r.event_type = 'reaction' AND r.event.message_id = m.event.message_id
GROUP BY ALL
