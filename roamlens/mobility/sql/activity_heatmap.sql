WITH tiled AS (
    SELECT zoom, floor(lat * 2 ** zoom)::INT AS cell_y, floor(lon * 2 ** zoom)::INT AS cell_x,
        user_id, event_type,
        count(*) OVER (PARTITION BY zoom, cell_y, cell_x, event_type) AS of_type
    FROM placed, (VALUES (0), (3), (6)) zooms(zoom) WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT zoom, cell_y, cell_x, count(*) AS events, count(DISTINCT user_id) AS users,
    arg_min(event_type, (-of_type, event_type)) AS top_type
FROM tiled GROUP BY ALL
