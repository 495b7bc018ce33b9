WITH texts AS (
    SELECT DISTINCT
        unnest([event.datetime, event.message_ts, event.reaction_from, event.user]) AS text
    FROM geo_events_text
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))? *$',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS part,
    ('0' || part['hours'])::INT * 60 + ('0' || part['minutes'])::INT AS shift
    FROM texts WHERE trim(text, ' ') <> ''
), parsed AS (
    SELECT text,
        if(regexp_full_match(text, ' *[0-9]+ *'), try_cast(text AS BIGINT), NULL) AS id,
        CASE WHEN shift <= 18 * 60 AND part.clock NOT LIKE '0000%' THEN
            try_cast(part.clock || left(part.fraction, 7) AS TIMESTAMP)
                - to_minutes(if(part.sign = '-', -shift, shift))
        END AS ts
    FROM parts
)
SELECT folder_date, event_type, coalesce(event.message_from, u.id, r.id) AS user_id,
    coalesce(d.ts, m.ts) AS event_ts, lat, lon, event.message_to, event.subscription_channel,
    if(d.text IS NOT NULL AND d.ts IS NULL, ['datetime'], [])
        || if(m.text IS NOT NULL AND m.ts IS NULL, ['message_ts'], [])
        || if(r.text IS NOT NULL AND r.id IS NULL, ['reaction_from'], [])
        || if(u.text IS NOT NULL AND u.id IS NULL, ['user'], []) AS faults
FROM geo_events_text
LEFT JOIN parsed d ON d.text = event.datetime
LEFT JOIN parsed m ON m.text = event.message_ts
LEFT JOIN parsed r ON r.text = event.reaction_from
LEFT JOIN parsed u ON u.text = event.user
