SELECT sale_date, category, sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers, round(avg(cents)) / 100 AS avg_order_value
FROM sales LEFT JOIN current_catalog USING (product_id)
GROUP BY ALL
