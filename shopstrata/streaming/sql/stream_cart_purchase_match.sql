SELECT c.arrival_id AS cart_arrival_id, p.arrival_id AS purchase_arrival_id, user_id, product_id,
       c.event_time AS cart_time, p.event_time AS purchase_time, p.amount
FROM valid_arrivals c JOIN valid_arrivals p USING (user_id, product_id)
WHERE c.event_type = 'cart' AND p.event_type = 'purchase'
  AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
