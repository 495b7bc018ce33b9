-- The stream must end where the batch query does.
SELECT * FROM user_cities
