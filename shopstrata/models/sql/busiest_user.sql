SELECT mode(user_id) AS user_id FROM raw_events
