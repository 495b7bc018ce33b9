WITH RECURSIVE reach(user_left, user_right, hops) AS (
    SELECT DISTINCT user_left, user_left, 0 FROM suggestions
    UNION
    SELECT user_left, contact, hops + 1 FROM reach JOIN contacts ON user_id = user_right
    WHERE hops < 4
)
SELECT user_left, user_right, min(hops) AS hops
FROM suggestions LEFT JOIN reach USING (user_left, user_right) GROUP BY ALL
