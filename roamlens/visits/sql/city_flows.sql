SELECT city_before AS from_city, city AS to_city, date_trunc('month', day)::DATE AS month_start,
    count(*) AS moves, count(DISTINCT user_id) AS users,
    median(epoch_us(event_ts) - epoch_us(ts_before)) / 1e6 AS median_gap_seconds
FROM steps WHERE city <> city_before GROUP BY ALL
