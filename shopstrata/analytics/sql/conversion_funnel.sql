WITH opened AS (
    SELECT user_id, product_id, min(event_time) AS opened_at FROM product_views GROUP BY ALL
),
carted AS (
    SELECT *, (
        SELECT min(event_time) FROM valid_events e
        WHERE e.user_id = o.user_id AND e.product_id = o.product_id AND event_type = 'cart'
          AND event_time BETWEEN opened_at AND opened_at + INTERVAL 168 HOUR
    ) AS carted_at
    FROM opened o
),
followed AS (
    SELECT *, EXISTS (
        FROM sales s WHERE s.user_id = c.user_id AND s.product_id = c.product_id
                       AND event_time BETWEEN carted_at AND opened_at + INTERVAL 168 HOUR
    ) AS bought
    FROM carted c
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters,
       count(*) FILTER (bought) AS buyers, buyers / viewers AS conversion
FROM followed GROUP BY product_id
