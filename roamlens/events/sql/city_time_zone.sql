SELECT zone_id, city, tz_name, source_zone_id, distance_km FROM clocks
