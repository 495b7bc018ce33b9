SELECT zone_id, city, lat AS city_lat, lon AS city_lon FROM zones
