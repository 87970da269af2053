SELECT * FROM valid_events
