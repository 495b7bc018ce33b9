WITH newcomers AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, cohort_week) AS cohort_users
    FROM (
        SELECT user_id, arg_min(zone_id, step) AS zone_id, min(event_ts) AS registered_ts,
            date_trunc('week', min(day))::DATE AS cohort_week
        FROM steps WHERE event_type = 'registration' GROUP BY user_id
    )
)
SELECT zone_id, cohort_week, ((day - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM newcomers JOIN activity USING (user_id)
WHERE event_type <> 'registration' AND event_ts >= registered_ts
GROUP BY zone_id, cohort_week, week_no, cohort_users
