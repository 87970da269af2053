SELECT e.product_id, event_id, user_id, event_type, amount, event_time, name, category, price
FROM raw_events e LEFT JOIN products p ON e.product_id = p.product_id
