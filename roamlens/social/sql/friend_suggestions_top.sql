SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY len(channels) DESC, distance_km, other_user
    ))::INT AS suggestion_rank,
    other_user, channels, distance_km
FROM (
    SELECT unnest([user_left, user_right]) AS user_id,
        unnest([user_right, user_left]) AS other_user, channels, distance_km
    FROM suggestions
)
QUALIFY suggestion_rank <= 5
