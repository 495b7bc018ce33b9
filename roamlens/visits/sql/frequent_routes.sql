SELECT a.city AS first_city, b.city AS second_city, c.city AS third_city,
    count(DISTINCT a.user_id) AS users, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY a.city, b.city) AS share
FROM runs a
JOIN runs b ON b.user_id = a.user_id AND b.run_no = a.run_no + 1
JOIN runs c ON c.user_id = a.user_id AND c.run_no = a.run_no + 2
GROUP BY a.city, b.city, c.city QUALIFY users >= 2
