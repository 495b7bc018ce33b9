SELECT user_id, event_type, event_ts, lat, lon, zone_id, city, distance_km FROM located
