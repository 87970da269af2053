WITH cells AS (
    SELECT 'raw_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (amount + 0 AS amount) FROM raw_events))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (price + 0 AS price) FROM products))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
columns AS (
    SELECT 'raw_events' AS table_name, column_name FROM (DESCRIBE raw_events)
    UNION ALL
    SELECT 'products', column_name FROM (DESCRIBE products)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM columns
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
