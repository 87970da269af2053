SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS arrivals,
       count(*) FILTER (event_id IS NULL OR event_time IS NULL) AS invalid_rows,
       count(a.product_id) - count(p.product_id) AS unknown_products,
       count(*) - count(*) FILTER (event_type IN ('view', 'search', 'cart', 'purchase'))
           AS odd_types,
       invalid_rows * 50 <= arrivals AS passed
FROM event_arrivals a
LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON a.product_id = p.product_id
GROUP BY 1
