SELECT e.zone_id AS old_zone, n.zone_id AS new_zone, e.city AS old_city, n.city AS new_city,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM located e JOIN nearest_by_edition n USING (lat, lon) WHERE edition = 2 GROUP BY ALL
