SELECT user_id, event_type, event_ts, t.lat, t.lon, sent_zone_id,
    z.zone_id, z.city, km(t, z) AS distance_km
FROM (
    SELECT event_no, user_id, event_type, event_ts, e.lon AS lat, e.lat AS lon,
        zone_id AS sent_zone_id
    FROM located e WHERE abs(e.lat) > 90 OR abs(e.lon) > 180 OR e.distance_km > 1000
) t, zones z
WHERE abs(t.lat) <= 90 AND abs(t.lon) <= 180 AND (abs(t.lon) > 90 OR distance_km <= 100)
QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY distance_km, z.zone_id) = 1
