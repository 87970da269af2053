SELECT user_id, count(*) AS source_rows FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id
