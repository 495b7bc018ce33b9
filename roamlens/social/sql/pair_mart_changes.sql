WITH compared AS (
    SELECT user_left, user_right, max(zone_id) FILTER (days_ago = 7) AS old_zone,
        max(zone_id) FILTER (days_ago = 0) AS new_zone
    FROM past_suggestions JOIN nearest USING (lat, lon) GROUP BY ALL
)
SELECT user_left, user_right,
    CASE WHEN old_zone IS NULL THEN 'added'
        WHEN new_zone IS NOT NULL THEN 'rezoned'
        WHEN (user_left, user_right) IN (FROM exchanges) THEN 'messaged'
        ELSE 'moved_apart'
    END AS change_type,
    old_zone, new_zone
FROM compared WHERE old_zone IS DISTINCT FROM new_zone
