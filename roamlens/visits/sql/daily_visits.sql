SELECT user_id, city, day AS visit_day, max(event_ts) AS last_ts, count(*) AS events
FROM steps GROUP BY ALL
