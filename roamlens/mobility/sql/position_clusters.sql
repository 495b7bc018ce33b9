WITH RECURSIVE near AS (
    SELECT a.user_id, b.user_id AS other, km(a, b) AS apart
    FROM positions a, positions b WHERE apart <= 1
), core AS (
    SELECT user_id FROM near GROUP BY user_id HAVING count(*) >= 5
), reach(user_id, origin) AS (
    SELECT user_id, user_id FROM core
    UNION
    SELECT other, origin FROM reach JOIN near USING (user_id) WHERE other IN (FROM core)
), members AS (
    SELECT user_id, arg_min(cluster_id, (apart, other)) AS cluster_id
    FROM near LEFT JOIN (
        SELECT user_id AS other, min(origin) AS cluster_id FROM reach GROUP BY ALL
    ) USING (other)
    GROUP BY user_id
)
SELECT user_id, user_id IN (FROM core) AS is_core, cluster_id,
    nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM members
