SELECT zone_id, user_id, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY zone_id))::BIGINT AS zone_events
FROM located WHERE user_id IS NOT NULL
GROUP BY zone_id, user_id QUALIFY count(*) * 50 >= zone_events
