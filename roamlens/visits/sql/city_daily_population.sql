WITH whereabouts AS (
    SELECT report_day, user_id, arg_max(city, step) AS tonight, max(day) = report_day AS is_seen,
        arg_max(city, step) FILTER (day < report_day) AS last_night
    FROM calendar JOIN steps ON day <= report_day GROUP BY report_day, user_id
)
SELECT tonight AS city, report_day, count(*) AS users, count(*) FILTER (is_seen) AS seen,
    count(*) FILTER (tonight <> last_night) AS arrivals
FROM whereabouts GROUP BY ALL
