SELECT window_day AS folder_date, count(d.folder_date) = 0 AS missing,
    count(d.folder_date) AS row_count,
    count(*) FILTER (is_core AND has_position) AS usable_rows,
    count(DISTINCT user_id) FILTER (is_core AND has_position) AS users,
    min(event_ts) FILTER (is_core AND has_position) AS first_ts,
    max(event_ts) FILTER (is_core AND has_position) AS last_ts
FROM (
    SELECT coalesce(last_day, DATE '1970-01-01') - back::INT AS window_day
    FROM period, range(30) r(back)
)
LEFT JOIN deliveries d ON d.folder_date = window_day
GROUP BY window_day
