SELECT user_id, city, first_day, last_day, days, last_ts FROM streaks
