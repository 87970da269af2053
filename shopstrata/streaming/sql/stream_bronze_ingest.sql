SELECT * FROM loaded_events
