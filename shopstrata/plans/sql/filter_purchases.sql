SELECT * FROM silver WHERE event_type = 'purchase'
