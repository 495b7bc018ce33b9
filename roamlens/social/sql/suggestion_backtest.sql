SELECT CASE WHEN distance_km <= 0.25 THEN 250 WHEN distance_km <= 0.5 THEN 500 ELSE 1000 END
        AS band_m,
    least(coalesce(len(channels), 0), 2)::INT AS shared_channels, count(*) AS pairs,
    count(e.user_left) AS connected, connected / pairs AS rate
FROM past_strangers LEFT JOIN exchanges e USING (user_left, user_right)
WHERE days_ago = 28 GROUP BY band_m, shared_channels
