SELECT m.zone_id AS from_zone, s.zone_id AS to_zone, count(*) AS messages,
    count(DISTINCT m.user_id) AS senders, count(DISTINCT recipient) AS recipients
FROM (
    SELECT *, event.message_to AS recipient FROM steps
    WHERE event_type = 'message' AND event.message_from <> event.message_to
) m
ASOF LEFT JOIN (SELECT user_id, event_ts, max(zone_id) AS zone_id FROM steps GROUP BY ALL) s
    ON s.user_id = recipient AND s.event_ts <= m.event_ts
GROUP BY ALL
