SELECT * EXCLUDE (arrival_id, arrived_at) FROM valid_arrivals
EXCEPT
SELECT * FROM raw_events
