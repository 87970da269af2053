SELECT event_id, count(*) AS copies,
       count(DISTINCT (user_id, event_type, product_id, amount, event_time)) AS versions,
       min(event_time) AS first_time, max(event_time) AS last_time,
       count(event_time) FILTER (event_type = 'purchase') AS counted_orders,
       coalesce(
           sum(round(amount * 100)) FILTER (event_type = 'purchase' AND event_time IS NOT NULL), 0
       )
           / 100 AS counted_revenue
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1
