SELECT 'events' AS dataset, * REPLACE (nullif(event_type, '') AS event_type) FROM raw_events
UNION ALL BY NAME
SELECT 'products' AS dataset, * REPLACE (nullif(name, '') AS name, nullif(category, '') AS category)
FROM products
