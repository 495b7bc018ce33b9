SELECT zone_id, date_trunc('month', day)::DATE AS month_start, event_type,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM located WHERE day IS NOT NULL
GROUP BY CUBE (zone_id, month_start, event_type) HAVING count(*) > 0
