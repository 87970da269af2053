WITH traffic AS (
    SELECT product_id, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS orders,
           coalesce(sum(round(amount * 100)) FILTER (event_type = 'purchase'), 0) AS cents,
           (SELECT count(*) FROM products p WHERE p.product_id = e.product_id) AS catalog_rows
    FROM valid_events e GROUP BY product_id
)
SELECT product_id,
       CASE WHEN product_id IS NULL THEN 'no_key'
            WHEN catalog_rows = 0 THEN 'unknown' ELSE 'repeated' END AS problem,
       catalog_rows, event_count, orders, cents / 100 AS revenue,
       event_count * greatest(catalog_rows - 1, 0) AS extra_rows,
       cents * greatest(catalog_rows - 1, 0) / 100 AS extra_revenue
FROM traffic WHERE catalog_rows <> 1
