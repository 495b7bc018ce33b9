WITH long_streaks AS (
    SELECT *,
        city IS DISTINCT FROM lag(city) OVER (PARTITION BY user_id ORDER BY last_step) AS moved
    FROM streaks WHERE days >= 27
), periods AS (
    SELECT user_id, period_no::INT AS period_no, city AS home_city,
        arg_min(first_day, last_step) AS first_day, arg_max(last_day, last_step) AS last_day
    FROM (
        SELECT *,
            count(*) FILTER (moved) OVER (PARTITION BY user_id ORDER BY last_step) AS period_no
        FROM long_streaks
    ) GROUP BY ALL
)
SELECT *, lag(home_city) OVER (PARTITION BY user_id ORDER BY period_no) AS previous_city,
    period_no = max(period_no) OVER (PARTITION BY user_id) AS is_current
FROM periods
