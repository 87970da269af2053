SELECT *, CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END AS revenue FROM raw_events
