WITH checked AS (
    SELECT folder_date, folder_date - day AS days_late,
        NOT is_core AS is_other, NOT has_position AS is_blind,
        has_position AND (abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0)) AS is_astray,
        user_id IS NULL AS is_anonymous, day IS NULL AS is_timeless,
        coalesce(day > folder_date, false) AS is_early,
        is_other OR is_blind OR is_astray OR is_anonymous OR is_timeless OR is_early AS is_faulty
    FROM deliveries
)
SELECT folder_date, count(*) AS row_count,
    count(*) FILTER (is_other) AS other_type, count(*) FILTER (is_blind) AS no_position,
    count(*) FILTER (is_astray) AS bad_position, count(*) FILTER (is_anonymous) AS no_actor,
    count(*) FILTER (is_timeless) AS no_time, count(*) FILTER (is_early) AS future_time,
    count(*) FILTER (is_faulty) AS quarantined, count(*) FILTER (NOT is_faulty) AS accepted,
    count(*) FILTER (NOT is_faulty AND days_late > 0) AS late_rows,
    coalesce(max(days_late) FILTER (NOT is_faulty), 0)::INT AS max_days_late
FROM checked GROUP BY folder_date
