WITH home_runs AS (
    SELECT user_id, row_number() OVER in_order AS trip_no, home_city, last_ts AS left_ts,
        lead(first_ts) OVER in_order AS back_ts, run_no AS left_no,
        lead(run_no) OVER in_order AS back_no
    FROM runs JOIN homes USING (user_id) WHERE city = home_city
    WINDOW in_order AS (PARTITION BY user_id ORDER BY run_no)
)
SELECT user_id, trip_no, home_city, left_ts, back_ts, list(city ORDER BY run_no) AS cities
FROM home_runs JOIN runs USING (user_id)
WHERE run_no > left_no AND run_no < back_no GROUP BY ALL
