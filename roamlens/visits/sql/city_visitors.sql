WITH origins AS (
    SELECT city, date_trunc('month', day)::DATE AS month_start, home_city,
        count(DISTINCT user_id) AS users
    FROM steps LEFT JOIN homes USING (user_id) GROUP BY ALL
)
SELECT city, month_start,
    sum(if(home_city = city, users, 0))::BIGINT AS residents,
    sum(if(home_city <> city, users, 0))::BIGINT AS visitors,
    sum(if(home_city IS NULL, users, 0))::BIGINT AS without_home,
    first(home_city ORDER BY users DESC, home_city) FILTER (home_city <> city) AS top_origin
FROM origins GROUP BY ALL
