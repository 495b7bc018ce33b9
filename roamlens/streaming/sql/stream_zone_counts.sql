SELECT zone_id, date_trunc('hour', event_ts) AS hour_start,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) FILTER (event_type = 'registration') AS registrations
FROM located WHERE is_timely GROUP BY ALL
