WITH timed AS (
    SELECT user_id, lat, lon, timezone(tz_name, timezone('UTC', event_ts)) AS local_ts,
        CASE WHEN hour(local_ts) >= 20 OR hour(local_ts) <= 6 THEN 'night'
            WHEN hour(local_ts) BETWEEN 9 AND 16 AND isodow(local_ts) <= 5 THEN 'work'
        END AS kind
    FROM steps JOIN clocks USING (zone_id) WHERE abs(lat) <= 90 AND abs(lon) <= 180
), cells AS (
    SELECT user_id, kind, floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x,
        count(DISTINCT local_ts::DATE) AS days, count(*) AS events
    FROM timed WHERE kind IS NOT NULL GROUP BY ALL
)
SELECT * FROM cells
QUALIFY row_number() OVER (
    PARTITION BY user_id, kind ORDER BY days DESC, events DESC, cell_y, cell_x) = 1
