SELECT user_id, act_city, home_city, travel_count, travel_array,
    timezone(tz_name, timezone('UTC', event_ts)) AS local_time
FROM user_rows JOIN own_clocks USING (zone_id)
WHERE home_days = 3 AND tz_name IS NOT NULL
