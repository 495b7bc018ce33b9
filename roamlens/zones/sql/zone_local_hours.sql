SELECT zone_id, isodow(local_ts)::INT AS local_weekday, hour(local_ts)::INT AS local_hour,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT zone_id, user_id, timezone(tz_name, timezone('UTC', event_ts)) AS local_ts
    FROM located JOIN clocks USING (zone_id) WHERE event_ts IS NOT NULL
) GROUP BY ALL
