WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM follows)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (channel_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING count(*) >= 3
