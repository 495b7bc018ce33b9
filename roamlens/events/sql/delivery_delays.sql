SELECT *, sum(events) OVER (PARTITION BY event_type ORDER BY days_late)
    / sum(events) OVER (PARTITION BY event_type) AS share_arrived
FROM (
    SELECT event_type, (first_folder - day)::INT AS days_late, count(*) AS events
    FROM activity WHERE first_folder >= day GROUP BY ALL
)
