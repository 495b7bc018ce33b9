-- Updating day by day must end where a full run does.
SELECT * FROM user_mart
