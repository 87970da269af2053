SELECT DISTINCT user_id, product_id, event_time AS cart_time, EXISTS (
    FROM sales s WHERE s.user_id = c.user_id AND s.product_id = c.product_id
                   AND s.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
) AS converted
FROM valid_events c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_time::DATE BETWEEN '2024-03-11' AND '2024-04-06'
