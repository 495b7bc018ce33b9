WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT DISTINCT user_id, floor(lat * 32) AS y, floor(lon * 32) AS x
        FROM placed WHERE user_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    )
    QUALIFY size >= 3
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_cells,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM cells a JOIN cells b USING (y, x) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
