SELECT * EXCLUDE (file_name) FROM loaded_events
