SELECT zone_id, city, events, users, tz_name,
    ahead - 24 * floor((ahead + 12) / 24) AS hours_from_sun,
    list_filter([
        if(EXISTS (FROM zones o WHERE (o.lat, o.lon) = (z.lat, z.lon) AND o.zone_id < z.zone_id),
            'hidden', NULL),
        if(events = 0, 'unused', NULL),
        if(EXISTS (FROM zones o WHERE o.city = z.city AND o.zone_id <> z.zone_id),
            'shared_name', NULL),
        if(source_zone_id IS DISTINCT FROM zone_id, 'borrowed_clock', NULL),
        if(abs(ahead - 24 * floor((ahead + 12) / 24)) > 4, 'wrong_clock', NULL)
    ], lambda finding: finding IS NOT NULL) AS findings
FROM (
    SELECT *, (last_day + 1)::TIMESTAMP AS as_of,
        epoch(timezone(tz_name, timezone('UTC', as_of)) - as_of) / 3600 - lon / 15 AS ahead,
        (SELECT count(*) FROM located e WHERE e.zone_id = zones.zone_id) AS events,
        (SELECT count(DISTINCT user_id) FROM located e WHERE e.zone_id = zones.zone_id) AS users
    FROM zones JOIN clocks USING (zone_id, city), period
) z
