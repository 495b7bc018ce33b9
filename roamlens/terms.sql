-- The terms that the plain SQL definitions of the queries share.
WITH
deliveries AS (
    SELECT *,
        coalesce(event.message_from, event.user, event.reaction_from) AS user_id,
        coalesce(event.datetime, event.message_ts) AS event_ts,
        event_ts::DATE AS day,
        coalesce(event_type IN ('message', 'reaction', 'subscription', 'registration'), false)
            AS is_core,
        coalesce(isfinite(lat) AND isfinite(lon), false) AS has_position
    FROM geo_events
),
period AS (SELECT min(folder_date) AS first_day, max(folder_date) AS last_day FROM geo_events),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_day
    FROM period
),
-- Each event once. It is timely if some delivery came within three days.
unique_events AS (
    SELECT row_number() OVER () AS event_no, * FROM (
        SELECT * EXCLUDE (folder_date),
            count(*) AS deliveries, min(folder_date) AS first_folder,
            max(folder_date) AS last_folder, list(folder_date) AS folders,
            bool_or(folder_date - day BETWEEN 0 AND 3) AS is_timely
        FROM deliveries GROUP BY ALL
    )
),
activity AS MATERIALIZED (SELECT * FROM unique_events WHERE is_core),
placed AS (SELECT * FROM activity WHERE has_position),
tracks AS (SELECT * FROM placed WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),

-- The city directory, in both editions.
editions AS (
    SELECT * FROM (
        SELECT edition, try_cast(trim(id, ' ') AS BIGINT) AS zone_id, city,
            try_cast(replace(lat, ',', '.') AS DOUBLE) AS lat,
            try_cast(replace(lng, ',', '.') AS DOUBLE) AS lon
        FROM (SELECT 1 AS edition, * FROM geo_cities UNION ALL SELECT 2, * FROM geo_cities_next) c
        WHERE regexp_full_match(id, ' *[0-9]{1,18} *') AND trim(city, ' ') <> ''
            AND regexp_full_match(c.lat, ' *[+-]?[0-9]+([.,][0-9]+)? *')
            AND regexp_full_match(c.lng, ' *[+-]?[0-9]+([.,][0-9]+)? *')
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY edition, zone_id ORDER BY city, lat, lon) = 1
),
zones AS (SELECT * EXCLUDE (edition) FROM editions WHERE edition = 1),
own_clocks AS (
    SELECT *, (SELECT min(tz_name) FROM time_zones WHERE contains(tz_name, city)) AS tz_name
    FROM zones
),
clocks AS (
    SELECT z.zone_id, z.city, coalesce(s.tz_name, 'Australia/Canberra') AS tz_name,
        s.zone_id AS source_zone_id, if(s.zone_id IS NULL, NULL, km(z, s)) AS distance_km
    FROM own_clocks z LEFT JOIN (FROM own_clocks WHERE tz_name IS NOT NULL) s ON true
    QUALIFY row_number() OVER (
        PARTITION BY z.zone_id ORDER BY s.zone_id <> z.zone_id, distance_km, s.zone_id) = 1
),
nearest_by_edition AS (
    SELECT edition, p.lat, p.lon,
        unnest(min({distance_km: km(p, z), zone_id: z.zone_id, city: z.city}))
    FROM (SELECT DISTINCT lat, lon FROM deliveries WHERE has_position) p, editions z
    GROUP BY edition, p.lat, p.lon
),
nearest AS (SELECT * EXCLUDE (edition) FROM nearest_by_edition WHERE edition = 1),
located AS (SELECT * FROM placed JOIN nearest USING (lat, lon)),

-- Users and cities.
steps AS (
    SELECT *, row_number() OVER in_order AS step,
        lag(city) OVER in_order AS city_before, lag(event_ts) OVER in_order AS ts_before
    FROM located WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, zone_id)
),
runs AS (
    SELECT user_id, run_no, city, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
        count(*) AS events
    FROM (
        SELECT *, count(*) FILTER (city IS DISTINCT FROM city_before)
            OVER (PARTITION BY user_id ORDER BY step) AS run_no
        FROM steps
    ) GROUP BY ALL
),
streaks AS (
    SELECT user_id, city, min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT day)::INT AS days, max(event_ts) AS last_ts, max(step) AS last_step
    FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY user_id, city ORDER BY day))::INT AS island
        FROM steps
    ) GROUP BY user_id, city, island
),
homes_by_rule AS (
    SELECT home_days, user_id, arg_max(city, last_step) AS home_city
    FROM streaks JOIN (VALUES (3), (27)) rules(home_days) ON days >= home_days GROUP BY ALL
),
homes AS (SELECT user_id, home_city FROM homes_by_rule WHERE home_days = 27),
user_cities AS (
    SELECT user_id, arg_max(city, step) AS act_city, max(event_ts) AS last_ts, home_city
    FROM steps LEFT JOIN homes USING (user_id) GROUP BY ALL
),
user_rows AS (
    SELECT home_days, zone_id, event_ts,
        user_id, city AS act_city, home_city, len(trips) AS travel_count, trips AS travel_array
    FROM (
        FROM located WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, zone_id DESC) = 1
    ) CROSS JOIN (VALUES (3), (27)) rules(home_days)
    LEFT JOIN homes_by_rule USING (user_id, home_days)
    LEFT JOIN (
        SELECT user_id, home_days, list(city ORDER BY run_no) AS trips
        FROM runs CROSS JOIN (VALUES (3), (27)) rules(home_days)
        LEFT JOIN homes_by_rule USING (user_id, home_days)
        WHERE city IS DISTINCT FROM home_city GROUP BY ALL
    ) USING (user_id, home_days)
),
user_mart AS (
    SELECT user_id, act_city, home_city, travel_count, travel_array,
        timezone(tz_name, timezone('UTC', event_ts)) AS local_time
    FROM user_rows JOIN clocks USING (zone_id) WHERE home_days = 27
),

-- Zones.
zone_days AS (
    SELECT z.zone_id, report_day, count(e.zone_id) AS events
    FROM zones z CROSS JOIN calendar
    LEFT JOIN located e ON e.zone_id = z.zone_id AND e.day = report_day GROUP BY ALL
),
zone_periods AS (
    SELECT month(day)::INT AS month, week(day)::INT AS week, zone_id,
        nullif(count(*) FILTER (event_type = 'message'), 0) AS messages,
        nullif(count(*) FILTER (event_type = 'reaction'), 0) AS reactions,
        nullif(count(*) FILTER (event_type = 'subscription'), 0) AS subscriptions,
        nullif(count(*) FILTER (event_type = 'registration'), 0) AS registrations
    FROM located WHERE day IS NOT NULL GROUP BY zone_id, month, ROLLUP (week)
),
zone_mart AS (
    SELECT month, w.week, zone_id,
        w.messages AS week_message, w.reactions AS week_reaction,
        w.subscriptions AS week_subscription, w.registrations AS week_user,
        m.messages AS month_message, m.reactions AS month_reaction,
        m.subscriptions AS month_subscription, m.registrations AS month_user
    FROM zone_periods w JOIN zone_periods m USING (zone_id, month)
    WHERE w.week IS NOT NULL AND m.week IS NULL
),

-- Relations between users. `days_ago` leaves out the folders of that many days at the end.
history AS (
    SELECT days_ago, d.* FROM deliveries d, period, (VALUES (0), (7), (28)) pasts(days_ago)
    WHERE folder_date <= last_day - days_ago
),
past_follows AS (
    SELECT DISTINCT days_ago, event.user AS user_id, event.subscription_channel AS channel_id
    FROM history
    WHERE event_type = 'subscription' AND event.user IS NOT NULL AND channel_id IS NOT NULL
),
past_exchanges AS (
    SELECT DISTINCT days_ago, least(event.message_from, event.message_to) AS user_left,
        greatest(event.message_from, event.message_to) AS user_right
    FROM history WHERE event_type = 'message' AND event.message_from <> event.message_to
),
past_positions AS (
    SELECT days_ago, event.user AS user_id, lat, lon, event.datetime AS position_ts
    FROM history WHERE has_position AND event.user IS NOT NULL AND event.datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY days_ago, event.user ORDER BY event.datetime DESC, lat, lon) = 1
),
past_strangers AS (
    SELECT * FROM (
        SELECT a.days_ago, a.user_id AS user_left, b.user_id AS user_right, a.lat, a.lon,
            km(a, b) AS distance_km
        FROM past_positions a JOIN past_positions b USING (days_ago)
        WHERE a.user_id < b.user_id AND distance_km <= 1
    )
    LEFT JOIN (
        SELECT days_ago, a.user_id AS user_left, b.user_id AS user_right,
            list(channel_id ORDER BY channel_id) AS channels
        FROM past_follows a JOIN past_follows b USING (days_ago, channel_id) GROUP BY ALL
    ) USING (days_ago, user_left, user_right)
    ANTI JOIN past_exchanges USING (days_ago, user_left, user_right)
),
past_suggestions AS (SELECT * FROM past_strangers WHERE channels IS NOT NULL),
follows AS (SELECT user_id, channel_id FROM past_follows WHERE days_ago = 0),
exchanges AS (SELECT user_left, user_right FROM past_exchanges WHERE days_ago = 0),
positions AS (SELECT * EXCLUDE (days_ago) FROM past_positions WHERE days_ago = 0),
suggestions AS (SELECT * EXCLUDE (days_ago) FROM past_suggestions WHERE days_ago = 0),
direct_messages AS (
    SELECT event.message_from AS sender, event.message_to AS recipient, *
    FROM activity WHERE event_type = 'message' AND sender <> recipient
),
contacts AS (
    SELECT sender AS user_id, recipient AS contact FROM direct_messages
    INTERSECT SELECT recipient, sender FROM direct_messages
)
