WITH counts AS (
    SELECT z.zone_id, week_start, isoyear(week_start)::INT AS iso_year,
        week(week_start)::INT AS iso_week,
        count(*) FILTER (event_type = 'message') AS messages,
        count(*) FILTER (event_type = 'reaction') AS reactions,
        count(*) FILTER (event_type = 'subscription') AS subscriptions,
        count(*) FILTER (event_type = 'registration') AS registrations,
        count(event_type) AS total
    FROM zones z
    CROSS JOIN (SELECT DISTINCT date_trunc('week', report_day)::DATE AS week_start FROM calendar)
    LEFT JOIN located e ON e.zone_id = z.zone_id AND date_trunc('week', e.day)::DATE = week_start
    GROUP BY ALL
)
SELECT * EXCLUDE (total),
    total - lag(total) OVER (PARTITION BY zone_id ORDER BY week_start) AS week_change,
    (rank() OVER (PARTITION BY week_start ORDER BY total DESC))::INT AS zone_rank
FROM counts
