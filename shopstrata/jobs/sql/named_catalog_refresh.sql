SELECT 'bronze' AS layer, 'orc' AS table_format, NULL::VARCHAR AS partition_column,
       count(*) AS row_count, (SELECT coalesce(sum(cents), 0) / 100 FROM (
           SELECT round(amount * 100)::BIGINT AS cents FROM raw_events WHERE event_type = 'purchase'
       )) AS revenue
FROM raw_events
UNION ALL
SELECT 'silver', 'parquet', 'event_date', count(*),
       (SELECT coalesce(sum(cents), 0) / 100 FROM purchases) FROM silver
UNION ALL
SELECT 'gold', 'orc', NULL, count(*), (SELECT coalesce(sum(cents), 0) / 100 FROM purchases) FROM gold
