SELECT *,
       CASE WHEN event_id IS NULL AND event_time IS NULL THEN 'missing_both'
            WHEN event_id IS NULL THEN 'missing_id' ELSE 'missing_time' END AS reason,
       CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END AS lost_revenue
FROM raw_events WHERE event_id IS NULL OR event_time IS NULL
