SELECT *, lead(city) OVER (PARTITION BY user_id ORDER BY run_no) AS next_city FROM runs
