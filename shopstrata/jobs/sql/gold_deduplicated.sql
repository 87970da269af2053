WITH kept AS (
    SELECT *, round(amount * 100) AS cents FROM valid_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_time DESC, amount DESC NULLS LAST, user_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, event_type DESC NULLS LAST
    )
)
SELECT event_time::DATE AS sale_date, category, sum(cents) / 100 AS total_revenue,
       count(*) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       round(avg(cents)) / 100 AS avg_order_value
FROM kept
LEFT JOIN (SELECT product_id, min(category) AS category FROM products GROUP BY 1) USING (product_id)
WHERE event_type = 'purchase'
GROUP BY ALL
