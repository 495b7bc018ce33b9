WITH seen AS (
    SELECT report_day AS run_date, user_id, city, day, (event_ts, zone_id) AS moment,
        day - (dense_rank() OVER (PARTITION BY report_day, user_id, city ORDER BY day))::INT
            AS island
    FROM (SELECT *, unnest(folders) AS folder FROM steps)
    JOIN calendar ON folder BETWEEN report_day - 2 AND report_day
), measured AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY run_date, user_id, city, island) AS days
    FROM seen
)
SELECT run_date, user_id, arg_max(city, moment) AS act_city,
    arg_max(city, moment) FILTER (days >= 3) AS home_city
FROM measured GROUP BY ALL
