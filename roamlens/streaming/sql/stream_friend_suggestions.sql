SELECT user_left, user_right, zone_id, s.distance_km
FROM suggestions s JOIN nearest USING (lat, lon)
