WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM follows
), related AS (
    SELECT a.channel_id, b.channel_id AS other_channel, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (user_id) WHERE a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size HAVING count(*) >= 2
)
SELECT channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY jaccard DESC, other_channel))::INT
        AS channel_rank,
    other_channel, shared_users, jaccard
FROM related QUALIFY channel_rank <= 5
