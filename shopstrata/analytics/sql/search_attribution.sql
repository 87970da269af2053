SELECT p.event_id, p.user_id, p.product_id, p.amount, p.event_time,
       s.event_id AS search_event_id, s.event_time AS search_time
FROM (SELECT *, row_number() OVER () AS purchase_no FROM sales) p
LEFT JOIN (SELECT * FROM valid_events WHERE event_type = 'search') s
  ON s.user_id = p.user_id AND s.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
QUALIFY row_number() OVER (PARTITION BY purchase_no ORDER BY s.event_time DESC, s.event_id DESC) = 1
