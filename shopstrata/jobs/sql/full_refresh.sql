SELECT event_time::DATE AS sale_date, category, sum(round(amount * 100)) / 100 AS total_revenue,
       count(*) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       round(avg(round(amount * 100))) / 100 AS avg_order_value
FROM loaded_events LEFT JOIN loaded_products USING (product_id)
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND event_type = 'purchase'
GROUP BY ALL
