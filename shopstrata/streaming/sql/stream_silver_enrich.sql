SELECT arrival_id, a.product_id, event_id, user_id, event_type, amount, event_time,
       name, category, price, CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END AS revenue
FROM valid_arrivals a LEFT JOIN products p ON a.product_id = p.product_id
