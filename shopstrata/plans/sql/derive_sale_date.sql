SELECT *, event_time::DATE AS sale_date FROM raw_events
