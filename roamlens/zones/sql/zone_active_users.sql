WITH so_far AS (
    SELECT zone_id, report_day, user_id, report_day - max(day) AS silent_days,
        min(day) = report_day AS is_new
    FROM calendar JOIN steps ON day <= report_day GROUP BY zone_id, report_day, user_id
)
SELECT zone_id, report_day, count(*) FILTER (silent_days < 1) AS users_1d,
    count(*) FILTER (silent_days < 7) AS users_7d, count(*) AS users_28d,
    count(*) FILTER (is_new) AS first_seen
FROM so_far WHERE silent_days < 28 GROUP BY ALL
