WITH taken AS (SELECT * FROM valid_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT c.user_id, c.product_id, c.event_time AS cart_time, min(s.event_time) AS next_purchase_time
FROM taken c
LEFT JOIN sales s
  ON s.user_id = c.user_id AND s.product_id = c.product_id AND s.event_time >= c.event_time
WHERE c.event_type = 'cart'
  AND c.event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM taken)
GROUP BY 1, 2, 3
HAVING next_purchase_time IS NULL OR next_purchase_time > c.event_time + INTERVAL 24 HOUR
