SELECT 'raw_events' AS table_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'events_enriched', count(*) FROM silver
UNION ALL SELECT 'daily_sales_by_category', count(*) FROM gold
