WITH newcomers AS (
    SELECT user_id, arg_min(zone_id, step) AS zone_id, min(event_ts) AS registered_ts
    FROM steps WHERE event_type = 'registration' GROUP BY user_id
), first_week AS (
    SELECT user_id, zone_id,
        min(event_ts) FILTER (event_type = 'subscription') AS first_subscription,
        max(event_ts) FILTER (event_type = 'message') AS last_message
    FROM newcomers JOIN activity USING (user_id)
    WHERE event_ts BETWEEN registered_ts AND registered_ts + INTERVAL 168 HOURS GROUP BY ALL
)
SELECT zone_id, count(*) AS registered, count(first_subscription) AS subscribed,
    count(*) FILTER (last_message >= first_subscription) AS messaged
FROM first_week GROUP BY zone_id
