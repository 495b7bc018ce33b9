WITH others AS (
    SELECT a.user_id, b.user_id AS other, km(a, b) AS apart
    FROM positions a JOIN positions b ON a.user_id <> b.user_id
)
SELECT user_id, count(*) FILTER (apart <= 1) AS neighbours,
    arg_min(other, (round(apart, 9), other)) AS nearest_user, min(apart) AS nearest_km
FROM positions LEFT JOIN others USING (user_id) GROUP BY user_id
