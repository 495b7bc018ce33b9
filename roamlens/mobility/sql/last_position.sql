SELECT user_id, lat, lon, position_ts, zone_id FROM positions LEFT JOIN nearest USING (lat, lon)
