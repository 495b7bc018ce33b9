SELECT home_days::INT AS home_days, count(user_id) AS users,
    count(*) FILTER (city = act_city) AS at_home, count(*) FILTER (city <> home_city) AS other_home
FROM (
    SELECT home_days, user_id, arg_max(city, last_step) AS city
    FROM streaks JOIN range(1, 61) rules(home_days) ON days >= home_days GROUP BY ALL
) JOIN user_cities USING (user_id) RIGHT JOIN range(1, 61) every_rule(home_days) USING (home_days)
GROUP BY ALL
