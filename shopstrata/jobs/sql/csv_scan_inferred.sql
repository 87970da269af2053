-- Holds as long as each text column has a value that is neither a number nor a time.
WITH described AS (
    SELECT 'events' AS dataset, count(*) AS row_count,
           ['event_id', 'user_id', 'event_type', 'product_id', 'amount', 'event_time'] AS names,
           ['integer', 'integer', 'string', 'integer', 'double', 'timestamp'] AS kinds,
           [count(event_id), count(user_id), count(nullif(event_type, '')), count(product_id),
            count(amount), count(event_time)] AS counts
    FROM raw_events
    UNION ALL
    SELECT 'products', count(*), ['product_id', 'name', 'category', 'price'],
           ['integer', 'string', 'string', 'double'],
           [count(product_id), count(nullif(name, '')), count(nullif(category, '')), count(price)]
    FROM products
)
SELECT dataset, names[i] AS column_name, i::INT AS column_position,
       if(counts[i] = 0, 'string', kinds[i]) AS inferred_kind, row_count, counts[i] AS value_count
FROM (SELECT *, generate_subscripts(names, 1) AS i FROM described)
