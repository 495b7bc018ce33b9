WITH counted AS (
    SELECT zone_id, channel_id,
        count(DISTINCT user_id) OVER (PARTITION BY zone_id) AS zone_users,
        count(*) OVER (PARTITION BY channel_id) / count(DISTINCT user_id) OVER () AS overall_share
    FROM follows JOIN positions USING (user_id) JOIN nearest USING (lat, lon)
)
SELECT zone_id,
    (row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel_id))::INT
        AS channel_rank,
    channel_id, count(*) AS followers, count(*) / zone_users / overall_share AS lift
FROM counted GROUP BY zone_id, channel_id, zone_users, overall_share QUALIFY channel_rank <= 5
