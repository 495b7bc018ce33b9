SELECT user_id, event_type, event_ts, zone_id, city, distance_km, first_folder FROM located
