SELECT user_left, user_right, last_day + 1 AS processed_dttm, zone_id,
    timezone(tz_name, timezone('UTC', processed_dttm::TIMESTAMP)) AS local_time
FROM suggestions JOIN nearest USING (lat, lon) JOIN clocks USING (zone_id), period
