SELECT event_time::DATE AS sale_date, category, sum(round(amount * 100)) / 100 AS total_revenue,
       count(*) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       round(avg(round(amount * 100))) / 100 AS avg_order_value
FROM (
    SELECT * FROM valid_events ANTI JOIN latest_arrivals USING (event_id)
    UNION ALL
    SELECT * FROM latest_arrivals WHERE event_time IS NOT NULL
)
LEFT JOIN products USING (product_id)
WHERE event_type = 'purchase'
GROUP BY ALL
