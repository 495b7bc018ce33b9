SELECT * FROM user_cities
