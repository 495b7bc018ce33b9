SELECT user_id, event_type, event_ts, event.message_id, deliveries, first_folder, last_folder
FROM unique_events WHERE deliveries > 1
