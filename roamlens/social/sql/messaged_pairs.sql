SELECT least(sender, recipient) AS user_left, greatest(sender, recipient) AS user_right,
    count(*) FILTER (sender < recipient) AS left_to_right,
    count(*) FILTER (sender > recipient) AS right_to_left,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM direct_messages GROUP BY ALL
