SELECT key_name, key_value, count(*) AS key_rows, (SELECT count(*) FROM raw_events) AS total_rows
FROM raw_events UNPIVOT (key_value FOR key_name IN (product_id, user_id))
GROUP BY key_name, key_value
