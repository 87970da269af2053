SELECT user_id, product_id, event_type = 'purchase' AS bought,
       event_time < '2024-03-11' AS in_training
FROM valid_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
