SELECT * FROM zone_mart
