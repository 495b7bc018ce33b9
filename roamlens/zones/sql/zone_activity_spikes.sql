WITH compared AS (
    SELECT d.*, e.events AS earlier,
        median(e.events) OVER (PARTITION BY d.zone_id, d.report_day) AS baseline
    FROM zone_days d JOIN zone_days e
        ON e.zone_id = d.zone_id AND d.report_day - e.report_day BETWEEN 1 AND 28
), measured AS (
    SELECT zone_id, report_day, events, baseline, median(abs(earlier - baseline)) AS spread
    FROM compared GROUP BY ALL HAVING count(*) = 28
)
SELECT *, (events - baseline) / greatest(spread, 1) AS score FROM measured WHERE score > 5
